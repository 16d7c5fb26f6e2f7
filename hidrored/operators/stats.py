"""Whole-table statistics: medians, quantiles and z-scores.

Whole-table statistics are one-row aggregates (partial on every partition,
merged once) attached to the rows with a cross join to that single row;
never an unpartitioned window over a large table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(col: Column) -> Column:
    """Exact median, interpolated between the two middle values; nulls skipped.

    Spark's exact percentile keeps one counter per distinct value, so it is
    cheap for small-integer columns such as report counts.
    """
    return F.percentile(col, F.lit(0.5)).cast("double")


def standardize(df: DataFrame, features: Sequence[str], prefix: str = "z_",
                keep: Sequence[str] = ()) -> DataFrame:
    """Add z-scores of ``features`` using the mean and *population* deviation.

    A constant (or all-null) feature gives 0. Returns ``keep`` columns plus
    one ``<prefix><feature>`` column per feature.
    """
    stats = df.agg(*[F.avg(c).alias(f"__m_{c}") for c in features],
                   *[F.stddev_pop(c).alias(f"__s_{c}") for c in features])
    joined = attach_one_row(df, stats)
    zs = []
    for c in features:
        s = F.col(f"__s_{c}")
        z = F.when(s.isNull() | (s == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"__m_{c}")) / s)
        zs.append(z.alias(f"{prefix}{c}"))
    return joined.select(*keep, *zs)


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a single-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so the join is
    a broadcast of one row, not a product of two tables.
    """
    return df.crossJoin(F.broadcast(one_row))


# Values of a group up to which its median is taken from one buffer, and the number of value
# ranges that a larger group is cut into.
LARGE_GROUP = 100_000
RANGES = 100
# Hash buckets in which groups are counted together to find the large ones.
BUCKETS = 65_536


def large_groups(df: DataFrame, keys: Sequence[str], large: int = LARGE_GROUP) -> DataFrame:
    """``keys`` and number of rows (``total``) of every group of more than ``large`` rows.

    Hash buckets are counted first, and only groups in a bucket of more than ``large`` rows are
    counted one by one, so a table of many small groups moves next to nothing. There is at most
    one result for every ``large`` rows, few enough to broadcast. ``df`` is read twice.
    """
    placed = df.select(*keys, F.pmod(F.hash(*keys), F.lit(BUCKETS)).alias("cubeta"))
    full = placed.groupBy("cubeta").agg(F.count("*").alias("n")).where(F.col("n") > large)
    return (placed.join(F.broadcast(full.select("cubeta")), "cubeta", "left_semi")
            .groupBy(*keys).agg(F.count("*").alias("total")).where(F.col("total") > large))


def group_medians(df: DataFrame, keys: Sequence[str], value: str, name: str,
                  large: int = LARGE_GROUP) -> DataFrame:
    """Exact interpolated median of ``value`` in every group of ``keys``, however large.

    A group of more than ``large`` values is cut into ranges at approximate quantiles. Exact
    counts per range tell which one or two hold the middle, and only their distinct values are
    put in order. ``df`` is read several times, so it should be a stored table. Null values and
    rows with a null key are skipped.
    """
    rows = df.select(*keys, F.col(value).alias("valor")).dropna()
    big = F.broadcast(large_groups(rows, keys, large))
    # Values move as they are: the buffers of a median take more room than a few values.
    small = (rows.join(big, list(keys), "left_anti").repartition(*keys).groupBy(*keys)
             .agg(exact_median(F.col("valor")).alias(name)))

    inside = rows.join(big, list(keys))
    limits = inside.groupBy(*keys).agg(F.percentile_approx(
        "valor", [i / RANGES for i in range(1, RANGES)], 10_000).alias("limites"))
    values = (inside.groupBy(*keys, "total", "valor").agg(F.count("*").alias("n"))
              .join(limits, list(keys))
              .withColumn("tramo", F.size(F.filter("limites", lambda limit: limit < F.col("valor"))))
              .drop("limites"))
    earlier = Window.partitionBy(*keys).orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    # Ranks from 0; an odd number of values has one in the middle, an even number two.
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    middle = (values.groupBy(*keys, "total", "tramo").agg(F.sum("n").alias("en_tramo"))
              .withColumn("antes", F.coalesce(F.sum("en_tramo").over(earlier), F.lit(0)))
              .where((F.col("antes") <= high) & (F.col("antes") + F.col("en_tramo") > low))
              .select(*keys, "tramo", "antes"))
    upto = Window.partitionBy(*keys, "tramo").orderBy("valor").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (values.join(middle, [*keys, "tramo"])
              .withColumn("hasta", F.col("antes") + F.sum("n").over(upto)))
    found = ranked.groupBy(*keys).agg(
        F.min(F.when(F.col("hasta") > low, F.col("valor"))).alias("a"),
        F.min(F.when(F.col("hasta") > high, F.col("valor"))).alias("b"))
    return small.unionByName(found.select(
        *keys, (F.col("a") + (F.col("b") - F.col("a")) / 2).cast("double").alias(name)))


def in_ranges(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted into ranges over all tasks, numbered in column ``tramo``; to be stored."""
    return df.repartitionByRange(*order).withColumn("tramo", F.spark_partition_id())


def with_running_total(df: DataFrame, order: Sequence[Column], value: str) -> DataFrame:
    """Add ``posicion`` (from 1) and ``acumulado`` (sum of ``value`` so far) in a global order.

    ``df`` is a stored table made by :func:`in_ranges` with the same order, which must leave no
    ties. Each range is summed up by itself; only one row for each range meets in one task.
    """
    parts = df.groupBy("tramo").agg(F.count("*").alias("n"), F.sum(value).alias("suma"))
    earlier = Window.orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("tramo", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_antes"),
                          F.coalesce(F.sum("suma").over(earlier), F.lit(0.0)).alias("suma_antes"))
    here = Window.partitionBy("tramo").orderBy(*order)
    upto = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (df.join(before, "tramo")
            .withColumn("posicion", (F.col("n_antes") + F.row_number().over(here)).cast("int"))
            .withColumn("acumulado", F.col("suma_antes") + F.sum(value).over(upto))
            .drop("tramo", "n_antes", "suma_antes"))


# Values gathered on the driver in the last step of the exact selection.
SELECT_COLLECT_LIMIT = 200_000
_APPROX_ACCURACY = 10_000


def exact_quantile_value(df: DataFrame, col: str, q: float,
                         collect_limit: int = SELECT_COLLECT_LIMIT) -> float | None:
    """Exact interpolated ``q`` quantile of a column, without one huge buffer.

    Distributed selection: ``percentile_approx`` proposes a bracket [a, b]
    around the wanted ranks, one counting pass checks that the bracket holds
    them (else it is widened), and the search narrows to the rows inside.
    Once at most ``collect_limit`` values remain they are sorted on the
    driver. Each narrowing divides the candidates by about the sketch's
    accuracy, so even a very large table needs only a few passes, and no
    task ever holds more than its sketch.
    """
    c = F.col(col)
    sub = df.select(c.cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = sub.count()
    if n == 0:
        return None
    pos = (n - 1) * float(q)
    lo, hi = int(math.floor(pos)), int(math.ceil(pos))
    frac = pos - lo
    below, m = 0, n
    eps = 4.0 / _APPROX_ACCURACY
    while m > collect_limit:
        r_lo, r_hi = (lo - below) / m, (hi - below) / m
        qs = [max(0.0, r_lo - eps), min(1.0, r_hi + eps)]
        a, b = sub.agg(F.percentile_approx("v", qs, _APPROX_ACCURACY).alias("p")).first()["p"]
        counts = sub.agg(F.count_if(F.col("v") < a).alias("lt"),
                         F.count_if(F.col("v") <= b).alias("le")).first()
        if counts["lt"] <= lo - below and counts["le"] > hi - below:
            if a == b:
                return float(a)
            if counts["le"] - counts["lt"] >= m:
                break
            below += counts["lt"]
            m = counts["le"] - counts["lt"]
            sub = sub.where((F.col("v") >= a) & (F.col("v") <= b))
        elif eps >= 1.0:
            break
        else:
            eps = min(1.0, eps * 4)
    if m > collect_limit:
        q_sub = (pos - below) / (m - 1) if m > 1 else 0.0
        row = sub.agg(F.percentile("v", F.lit(q_sub)).alias("p")).first()
        return None if row["p"] is None else float(row["p"])
    values = np.sort(np.array([r["v"] for r in sub.collect()], dtype=float))
    v_lo, v_hi = values[lo - below], values[hi - below]
    return float(v_lo + (v_hi - v_lo) * frac)
