"""Readers and writers: text with line numbers, Parquet under a declared schema, CSV, inline rows, and sinks."""
