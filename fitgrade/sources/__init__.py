"""Readers and writers for CSV deliveries, JSON label files, Parquet tables and the store."""
