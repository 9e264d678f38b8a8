"""Readers and writers: declared schemas, text formats and atomically replaced tables."""
