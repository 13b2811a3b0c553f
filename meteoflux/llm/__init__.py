"""Operators over text corpora: sharding, deduplication, filtering, tokenizing and packing of training data."""
