"""Readers for input tables, raw spreadsheet exports and manually maintained reference lists."""
