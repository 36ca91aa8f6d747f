"""Readers and writers for Parquet tables, the warehouse, CSV files and relational databases."""
