"""Readers and writers: Parquet tables, CSV, XML, binary files and JDBC."""
