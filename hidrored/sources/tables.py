"""Readers and writers for the stored tables.

Scans always apply the declared schema from :mod:`hidrored.sources.schemas`
and select only the columns a job asks for, so Catalyst prunes the Parquet
read down to those columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hidrored.session import path_exists
from hidrored.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema."""
    schema = schemas.TABLES[name]
    df = spark.read.schema(schema).parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a header CSV folder or file. With no schema the types are inferred."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


# Options of the CSV files written and read here: a header line, and fields
# holding a comma, quote or line break quoted with quotes doubled, so text
# reads back unchanged.
CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a header CSV folder (no index column) at a new ``path``; never overwrites."""
    writer = df.write.mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
