"""Readers and writers: input tables, stored tables, Feather and CSV files, and SQL databases."""
