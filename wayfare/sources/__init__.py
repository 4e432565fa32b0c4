"""Readers and writers: Parquet table folders, CSV feeds and JDBC."""
