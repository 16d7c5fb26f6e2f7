"""Shared plumbing for the jobs: table access and oracle-SQL fragments."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hidrored.operators.zones import ZoneResolver
from hidrored.session import ship_package, store_dir
from hidrored.sources.store import write_version
from hidrored.sources.tables import read_table


class Inputs:
    """Lazy access to the tables of one data folder, with one shared zone resolver."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        ship_package(spark)

    def table(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, list(columns) if columns else None)

    @cached_property
    def tag(self) -> str:
        """Short stable name of the data folder, used to scope stored tables."""
        return "data-" + hashlib.sha1(self.data_dir.rstrip("/").encode()).hexdigest()[:12]

    def store(self, *parts: str) -> str:
        """Folder in the job store for a table derived from this data folder.

        Scoping by source keeps jobs over different folders in one session
        from overwriting each other's stored tables.
        """
        return store_dir(self.spark, self.tag, *parts)

    @cached_property
    def resolver(self) -> ZoneResolver:
        return ZoneResolver(self.table("boroughs", "alcaldia"),
                            self.table("zone_aliases", "alias", "alcaldia"))


def materialize(inp: Inputs, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` in the job store; return it read back.

    Cuts the lineage before iterative or multi-pass steps: a lost executor
    then re-reads the stored table instead of recomputing the whole plan.
    """
    path = write_version(df, inp.store(name))
    return inp.spark.read.parquet(path)


# DuckDB expressions used by the oracle SQL of the jobs: the zone-key
# normalisation and the spelling -> borough-key lookup (alias first, and only
# targets that are boroughs).
NORMALIZE_SQL = "trim(regexp_replace(upper(strip_accents({x})), '\\s+', ' ', 'g'))"

ZONE_LOOKUP_CTE = """zone_lookup AS (
    SELECT b.alcaldia AS spelling, b.alcaldia AS zona FROM boroughs b
    WHERE b.alcaldia NOT IN (SELECT alias FROM zone_aliases)
    UNION ALL
    SELECT a.alias AS spelling, a.alcaldia AS zona
    FROM zone_aliases a JOIN boroughs b ON a.alcaldia = b.alcaldia
)"""


def norm_sql(x: str) -> str:
    return NORMALIZE_SQL.format(x=x)
