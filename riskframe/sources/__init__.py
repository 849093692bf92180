"""Readers and writers: Parquet tables, CSV text and JSON side files."""

from riskframe.sources.tables import (
    distinct_users,
    load_transactions,
    load_users,
    read_transactions,
    read_users,
    table_path,
)

__all__ = ["distinct_users", "load_transactions", "load_users", "read_transactions", "read_users", "table_path"]
