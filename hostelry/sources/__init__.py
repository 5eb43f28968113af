"""Readers and writers: hotel Parquet tables, uploaded JSON, CSV and JSON exchange files."""
