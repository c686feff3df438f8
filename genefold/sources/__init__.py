"""Readers and writers: typed Parquet tables, JSON payloads and report sinks."""
