"""Readers and writers for tables, text files, folders, sockets and Kafka."""

from tally.sources.files import read_csv_inferred, read_csv_schema, read_lines, read_table, table_path

__all__ = ["read_csv_inferred", "read_csv_schema", "read_lines", "read_table", "table_path"]
