"""Readers for orders and customers stored in Parquet, a relational database or CSV dumps."""
