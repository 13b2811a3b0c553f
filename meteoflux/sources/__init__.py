"""Readers and writers: landed tables, feed parsers and sinks."""
