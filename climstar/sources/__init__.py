"""Readers and writers: landed Parquet tables, CSV, JDBC and landing areas."""
