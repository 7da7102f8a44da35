"""Readers and writers: JSON and CSV for external data, Parquet between pipeline stages."""
