"""Readers for tables, text files and ZIP archives, and crash-safe Parquet output."""
