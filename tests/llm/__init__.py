"""Tests for the corpus operators. All texts, addresses and labels are synthetic."""
