"""Readers for the rental tables, spreadsheet workbooks and legacy sheet rows."""
