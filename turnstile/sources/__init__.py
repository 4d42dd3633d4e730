"""Declared schemas, table scans, the command log and snapshot sinks."""
