"""Data sources and sinks: table schemas, the warehouse folder and plain files."""
