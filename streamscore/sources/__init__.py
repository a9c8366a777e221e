"""Readers and writers: Parquet tables, CSV files, message topics and saved
model artifacts."""
