"""Readers and writers: Parquet tables, delimited text exports, JDBC extracts."""
