"""Readers and writers for Parquet tables, raw delimited files, split tables and tables that support upserts."""
