"""Readers and writers: CSV exports, Parquet layers and the SQL serving database."""
