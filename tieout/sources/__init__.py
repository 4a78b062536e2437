"""Readers and parsers for creditor data sources: tables, CSV, ZIP archives, text, JSON and databases."""
