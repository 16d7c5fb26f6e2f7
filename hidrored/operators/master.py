"""Master tables: one row per borough or per account with the model features.

Facts are aggregated before they are joined (a join of two raw fact tables
would multiply rows), and each side is unique on the join key when it meets
the base table. Missing measures are filled after the ratios are computed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hidrored.operators.readings import consumption_by_account, consumption_by_zone
from hidrored.operators.stats import attach_one_row
from hidrored.operators.reports import reports_by_account, reports_by_zone
from hidrored.operators.zones import ZoneResolver, population_by_zone

MASTER_COLUMNS = ["alcaldia", "superficie_km2", "poblacion", "consumo_total", "total_reportes",
                  "consumo_per_capita", "densidad_poblacional"]
ACCOUNT_MASTER_COLUMNS = ["account_id", "alcaldia", "habitantes", "consumo_total",
                          "total_reportes", "consumo_per_capita", "densidad_poblacional"]


def ratio(num: str, den: str):
    """num / den, null when a part is null or the divisor is 0."""
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def fill_missing(df: DataFrame, zero: Sequence[str] = (), mean: Sequence[str] = (),
                 floor_mean: Sequence[str] = ()) -> DataFrame:
    """Fill nulls: 0 for ``zero`` columns; the mean of the non-null values for
    ``mean`` columns; the mean rounded down for ``floor_mean`` (integer) columns.

    The means are one aggregate row attached with a cross join to that single
    row, which keeps the whole fill in one lazy plan (the input's shuffle is
    reused by both branches). A column with no value at all stays null.
    """
    stats_cols = [*mean, *floor_mean]
    out = df
    if stats_cols:
        stats = df.agg(*[F.avg(c).alias(f"__mean_{c}") for c in stats_cols])
        out = attach_one_row(out, stats)
    exprs = []
    for c in df.columns:
        dtype = df.schema[c].dataType
        if c in zero:
            exprs.append(F.coalesce(F.col(c), F.lit(0).cast(dtype)).alias(c))
        elif c in mean:
            exprs.append(F.coalesce(F.col(c), F.col(f"__mean_{c}").cast(dtype)).alias(c))
        elif c in floor_mean:
            exprs.append(F.coalesce(F.col(c), F.floor(F.col(f"__mean_{c}")).cast(dtype)).alias(c))
        else:
            exprs.append(F.col(c))
    return out.select(*exprs)


def master_from_totals(boroughs: DataFrame, population: DataFrame, totals: DataFrame) -> DataFrame:
    """Zone master before filling from per-zone totals.

    ``totals`` has (alcaldia, consumo_total, total_reportes) with at most one
    row per zone; ``population`` has (alcaldia, poblacion).
    """
    base = boroughs.select("alcaldia", "superficie_km2")
    joined = (base.join(totals.select("alcaldia", "consumo_total", "total_reportes"), "alcaldia", "left")
                  .join(population, "alcaldia", "left"))
    return joined.select(
        "alcaldia", "superficie_km2", F.col("poblacion").cast("long").alias("poblacion"),
        "consumo_total", F.col("total_reportes").cast("long").alias("total_reportes"),
        ratio("consumo_total", "poblacion").alias("consumo_per_capita"),
        ratio("poblacion", "superficie_km2").alias("densidad_poblacional"),
    )


def fill_master(raw: DataFrame) -> DataFrame:
    """Reports 0 when missing; other measures their mean (population rounded down)."""
    filled = fill_missing(raw, zero=["total_reportes"],
                          mean=["superficie_km2", "consumo_total", "consumo_per_capita",
                                "densidad_poblacional"],
                          floor_mean=["poblacion"])
    return filled.select(*MASTER_COLUMNS)


def zone_master_unfilled(resolver: ZoneResolver, boroughs: DataFrame, census: DataFrame,
                         readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Zone master before filling: measures joined onto every borough, with ratios."""
    cons = consumption_by_zone(resolver, readings).select("alcaldia", "consumo_total")
    reps = reports_by_zone(resolver, reports)
    totals = cons.join(reps, "alcaldia", "full")
    return master_from_totals(boroughs, population_by_zone(resolver, census), totals)


def build_master(resolver: ZoneResolver, boroughs: DataFrame, census: DataFrame,
                 readings: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per borough with the MASTER_COLUMNS, missing values filled.

    As one lazy plan the fill reads its input twice; jobs store the unfilled
    table first (see the zone-master job).
    """
    return fill_master(zone_master_unfilled(resolver, boroughs, census, readings, reports))


def zone_density(resolver: ZoneResolver, boroughs: DataFrame, census: DataFrame) -> DataFrame:
    """(alcaldia, densidad_poblacional) for every borough: census population / area."""
    pop = population_by_zone(resolver, census)
    return (boroughs.select("alcaldia", "superficie_km2").join(pop, "alcaldia", "left")
                    .select("alcaldia", ratio("poblacion", "superficie_km2").alias("densidad_poblacional")))


def account_master_unfilled(resolver: ZoneResolver, accounts: DataFrame, boroughs: DataFrame,
                            census: DataFrame, readings: DataFrame, reports: DataFrame) -> DataFrame:
    """Account master before filling.

    Consumption and report counts are aggregated per account first, so the
    joins with ``accounts`` are one-to-one and co-partitioned on account_id;
    the zone density is a 16-row table that Spark broadcasts.
    """
    cons = consumption_by_account(readings).select("account_id", "consumo_total")
    reps = reports_by_account(reports)
    dens = zone_density(resolver, boroughs, census)
    base = accounts.select("account_id", "alcaldia", "habitantes")
    joined = (base.join(cons, "account_id", "left")
                  .join(reps, "account_id", "left")
                  .join(dens, "alcaldia", "left"))
    return joined.select(
        "account_id", "alcaldia", "habitantes", "consumo_total",
        F.coalesce(F.col("total_reportes"), F.lit(0)).cast("long").alias("total_reportes"),
        ratio("consumo_total", "habitantes").alias("consumo_per_capita"),
        "densidad_poblacional",
    )


def fill_account_master(raw: DataFrame) -> DataFrame:
    """Null measures of an unfilled account master set to their mean."""
    filled = fill_missing(raw, mean=["consumo_total", "consumo_per_capita", "densidad_poblacional"],
                          floor_mean=["habitantes"])
    return filled.select(*ACCOUNT_MASTER_COLUMNS)


def build_account_master(resolver: ZoneResolver, accounts: DataFrame, boroughs: DataFrame,
                         census: DataFrame, readings: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per account with ACCOUNT_MASTER_COLUMNS, null measures set to their mean.

    As one lazy plan the fill reads its input twice (rows and means); jobs
    store the unfilled table first so the reading aggregation runs once.
    """
    return fill_account_master(
        account_master_unfilled(resolver, accounts, boroughs, census, readings, reports))
