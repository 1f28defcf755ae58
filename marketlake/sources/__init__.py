"""Readers and writers: delivered Parquet tables, CSV, text logs, JDBC and reports."""
