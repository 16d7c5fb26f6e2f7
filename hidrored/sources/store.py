"""Write-once, versioned tables in the job store.

Jobs never overwrite or delete stored files. Every write creates a fresh
``v=<stamp>`` folder (error-if-exists), and a version counts only once
Spark's job commit has written its ``_SUCCESS`` marker. A write stopped
half-way therefore leaves an uncommitted folder that readers ignore, and
rerunning simply writes a new version.

* a **table** is its newest committed version;
* a **partitioned log** (``<root>/<col>=<value>/v=<stamp>``) keeps, per
  partition value, its newest committed version. Replacing a run, a date or
  a micro-batch means writing a newer version of that partition;
* an **append log** is the union of all committed versions.

Listing goes through the Hadoop FileSystem API, so it works on any
filesystem Spark can write to.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"


def new_stamp() -> str:
    """Sortable, unique version name: UTC time to the microsecond plus a random tag."""
    now = time.time_ns() // 1000
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now // 1_000_000)) + \
        f"{now % 1_000_000:06d}Z-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` ([] when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    fs, _ = _fs(spark, path)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}"))


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Paths of the committed ``v=`` folders under ``root``, oldest first."""
    names = [n for n in list_dirs(spark, root) if n.startswith("v=")]
    return [f"{root}/{n}" for n in names if is_committed(spark, f"{root}/{n}")]


def write_version(df: DataFrame, root: str, fmt: str = "parquet",
                  partition_by: Sequence[str] = (), **options) -> str:
    """Write ``df`` as a new version of the table at ``root``; returns its path."""
    path = f"{root}/v={new_stamp()}"
    writer = df.write.mode("errorifexists").format(fmt)
    for key, value in options.items():
        writer = writer.option(key, value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of a table, or None when it has none."""
    path = latest_version(spark, root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_partition(df: DataFrame, root: str, column: str, value: str) -> str:
    """Write ``df`` as a new version of partition ``column=value`` of a partitioned log."""
    return write_version(df, f"{root}/{column}={value}")


def read_partitions(spark: SparkSession, root: str, column: str) -> DataFrame | None:
    """Newest committed version of every partition of a partitioned log.

    ``column`` comes back as a string column. Only the chosen version
    folders (one per partition) are read.
    """
    chosen = []
    for name in list_dirs(spark, root):
        if "=" not in name:
            continue
        latest = latest_version(spark, f"{root}/{name}")
        if latest is not None:
            chosen.append((name.split("=", 1)[1], latest.rsplit("v=", 1)[1]))
    if not chosen:
        return None
    reader = spark.read.option("basePath", root)
    paths = [f"{root}/{column}={value}/v={version}" for value, version in chosen]
    df = reader.parquet(*paths)
    if column not in df.columns:
        df = df.withColumn(column, F.lit(None).cast("string"))
    return df.withColumn(column, F.col(column).cast("string")).drop("v")


def read_appends(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """Union of all committed versions of an append log."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*versions)
