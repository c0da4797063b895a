"""Readers and writers for CSV deliveries, Parquet layers, the session catalog and relational databases."""
