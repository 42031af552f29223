"""Readers and writers for the shop's tables: Parquet, CSV, the store, the SQL catalog and JDBC."""
