"""Structured Streaming versions of the counting, set, signature, search and
assignment queries, and incremental loading of raw log files."""
