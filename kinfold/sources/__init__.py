"""Readers and writers for text files, Parquet datasets and incrementally updated tables."""
