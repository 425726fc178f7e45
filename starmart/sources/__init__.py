"""Readers for source data: raw tables, landing files and archived file contents."""
