"""Readers and writers: CSV extracts, the Parquet lake, catalog tables and views."""
