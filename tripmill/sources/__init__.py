"""Readers for source files and table directories."""
