"""Readers and writers: Parquet tables, JSON Lines, layers, catalog tables and exports."""
