"""Versioned Parquet tables and their catalog names."""
