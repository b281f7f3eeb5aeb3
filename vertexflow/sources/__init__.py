"""Readers and sinks: defined-zone Parquet tables, the raw delimited zone, the document container."""
