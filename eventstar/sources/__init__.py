"""Declared source schemas, readers and sinks."""
