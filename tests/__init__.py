"""Test suite for callweave."""
