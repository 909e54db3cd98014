"""Idempotent batch jobs that write tables and files. Each takes DataFrames and a target."""
