"""Structured Streaming jobs over the message topic and the history landing folder."""
