"""Readers and writers: Parquet tables, CSV, JSON and XLSX, on any Hadoop file system."""
