"""Readers and writers: Parquet tables, the agent registry, report files and relational databases."""
