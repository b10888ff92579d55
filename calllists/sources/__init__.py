"""Declared-schema readers: operational tables, the outcome log and mailing CSV files."""
