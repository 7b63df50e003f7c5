"""Readers and writers: raw inputs under a declared schema, and the lake's Parquet tables."""
