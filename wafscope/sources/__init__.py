"""Readers of the firewall exports: Parquet tables and CSV files."""
