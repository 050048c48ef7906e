"""Declared schemas, table readers and file sinks."""
