"""Sources and sinks: Parquet tables, CSV files, JDBC relations."""
from orderloom.sources.jdbc import jdbc_options, jdbc_scan
from orderloom.sources.tables import read_table, read_tables, table_path

__all__ = [
    "jdbc_options",
    "jdbc_scan",
    "read_table",
    "read_tables",
    "table_path",
]
