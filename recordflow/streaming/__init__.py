"""Streams and incremental runs over arriving files, with checkpoints and merge-on-read tables."""
