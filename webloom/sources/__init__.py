"""Readers and writers: Parquet tables, HTML corpora, text lines, JDBC, sinks."""
