"""Readers and writers: CSV in the jobs' dialects, Parquet, object stores and raw-zone landing."""
