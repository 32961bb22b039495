"""Readers and writers: Parquet tables, CSV exports and the geocode cache."""
