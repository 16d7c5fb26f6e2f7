"""Table upkeep on any DataFrame: defaults, key rules, insert-if-absent, first row per key.

Parquet has no MERGE and a path cannot be overwritten while it is read, so
these return the new table; callers write it to a new location or version.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill nulls of each named column with its default expression (column defaults on insert)."""
    out = df
    for name, default in defaults.items():
        out = out.withColumn(name, F.coalesce(F.col(name), default))
    return out


def constraint_violations(tables: Mapping[str, DataFrame],
                          rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(tabla, columna, regla, filas) for every (table, column, rule) given.

    ``not_null`` counts rows whose value is null; ``unique`` counts every copy
    of a non-null value that occurs more than once. Each unique check is a
    group-by on the column with partial aggregation, then a sum.
    """
    parts = []
    for tabla, columna, regla in rules:
        df = tables[tabla]
        if regla == "not_null":
            cnt = df.agg(F.count_if(F.col(columna).isNull()).alias("filas"))
        elif regla == "unique":
            cnt = (df.where(F.col(columna).isNotNull()).groupBy(columna)
                     .agg(F.count(F.lit(1)).alias("n"))
                     .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("filas")))
        else:
            raise ValueError(f"unknown rule {regla!r}")
        parts.append(cnt.select(F.lit(tabla).alias("tabla"), F.lit(columna).alias("columna"),
                                F.lit(regla).alias("regla"), F.col("filas").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key is not stored yet (the rows to append).

    A left anti-join on the key; incoming rows sharing a key among
    themselves keep only their first by the key's natural order, so applying
    the same batch twice appends nothing the second time. Null keys never
    match and are always appended.
    """
    keys = list(keys)
    cols = incoming.columns
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    nullish = incoming.where(has_null)
    keyed = incoming.where(~has_null)
    firsts = (keyed.groupBy(*keys).agg(F.min_by(F.struct(*cols), F.struct(*cols)).alias("r"))
                   .select("r.*"))
    return firsts.join(existing.select(*keys), keys, "left_anti").select(*cols).unionByName(nullish)


def first_by_key(df: DataFrame, key: Column | str, order: Sequence[str],
                 keys: DataFrame | None = None, key_name: str = "clave",
                 count_name: str | None = None) -> DataFrame:
    """The first row per key value (smallest ``order``), optionally only for ``keys``.

    A ``min_by`` aggregate per key: partial aggregation on every partition,
    so a key shared by a third of the rows costs no more than any other.
    ``keys`` (one column named ``key_name``) restricts the lookup with a
    semi-join. With ``count_name`` the number of rows per key is added.
    """
    k = F.col(key) if isinstance(key, str) else key
    cols = [c for c in df.columns]
    keyed = df.select(k.alias(key_name), *cols).where(F.col(key_name).isNotNull())
    if keys is not None:
        keyed = keyed.join(keys.select(key_name), key_name, "left_semi")
    aggs = [F.min_by(F.struct(*cols), F.struct(*[F.col(o) for o in order])).alias("r")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = keyed.groupBy(key_name).agg(*aggs)
    extra = [count_name] if count_name else []
    return out.select(key_name, "r.*", *extra)
