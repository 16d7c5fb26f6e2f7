"""Declared schemas, readers and writers."""

from hidrored.sources.store import (
    read_appends,
    read_latest,
    read_partitions,
    write_partition,
    write_version,
)
from hidrored.sources.tables import read_csv, read_table, write_csv

__all__ = ["read_appends", "read_csv", "read_latest", "read_partitions", "read_table", "write_csv", "write_partition", "write_version"]
