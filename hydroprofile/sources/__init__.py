"""Readers for Parquet tables and CSV exports, and writers for job output."""
