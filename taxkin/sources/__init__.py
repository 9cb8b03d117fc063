"""Scans and sinks: survey tables, XML codebooks, fixed-width extracts, CSV and Parquet output."""
