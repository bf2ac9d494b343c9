"""Readers and writers: text logs, Parquet tables, CSV folders and catalog tables."""
