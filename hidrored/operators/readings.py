"""Meter-reading operators: de-duplication, consumption totals, quality counts.

The head-end re-sends about 1% of readings as identical rows with the same
``reading_id``; every total here counts a reading once. De-duplication is one
shuffle on ``reading_id`` (uniform, so it never skews) carrying only the
columns the caller needs. Totals by zone aggregate by the *raw* zone text
first and resolve the few distinct texts afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidrored.functions.time import local_timestamp
from hidrored.operators.stats import attach_one_row
from hidrored.operators.zones import ZoneResolver

# Readings whose local load time is this many hours after the reading are late.
LATE_AFTER_HOURS = 48


def distinct_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``reading_id`` with ``columns``.

    Rows sharing a reading_id are copies, equal in every column, so a
    ``distinct`` over the needed columns keeps one per reading. It plans as a
    hash aggregate on all columns (map-side de-duplication, no sort), where
    a ``dropDuplicates`` on the id alone would sort to keep string columns.
    """
    cols = list(dict.fromkeys(["reading_id", *columns]))
    return readings.select(*cols).distinct()


def valid_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct readings with non-null consumption."""
    cols = list(dict.fromkeys([*columns, "consumo_m3"]))
    return distinct_readings(readings, cols).where(F.col("consumo_m3").isNotNull())


def consumption_by_zone(resolver: ZoneResolver, readings: DataFrame) -> DataFrame:
    """(alcaldia, consumo_total, lecturas) per known borough with a reading."""
    by_raw = (valid_readings(readings, ["alcaldia"])
              .groupBy("alcaldia")
              .agg(F.sum("consumo_m3").alias("consumo"), F.count(F.lit(1)).alias("n")))
    keyed = resolver.known_groups(by_raw, "alcaldia", "zona", "n")
    return (keyed.groupBy("zona")
                 .agg(F.sum("consumo").alias("consumo_total"),
                      F.sum("n").cast("long").alias("lecturas"))
                 .withColumnRenamed("zona", "alcaldia"))


def monthly_consumption_by_zone(resolver: ZoneResolver, readings: DataFrame) -> DataFrame:
    """(alcaldia, mes, consumo, lecturas, cuentas) per known borough and reading month.

    Rows get their borough key from a lookup of their raw spelling (each
    distinct spelling normalised once); one aggregate then sums and counts,
    with the distinct-account count combined on the map side by (zone,
    month, account).
    """
    valid = valid_readings(readings, ["alcaldia", "account_id", "fecha_lectura"])
    keyed = (resolver.with_key_by_spelling(valid, "alcaldia", "zona",
                                           spellings_from=readings.select("alcaldia"))
             .where(F.col("zona").isNotNull()))
    return (keyed.groupBy(F.col("zona").alias("alcaldia"),
                          F.trunc(F.col("fecha_lectura").cast("date"), "month").alias("mes"))
                 .agg(F.sum("consumo_m3").alias("consumo"),
                      F.count(F.lit(1)).alias("lecturas"),
                      F.countDistinct("account_id").alias("cuentas")))


def consumption_by_account(readings: DataFrame) -> DataFrame:
    """(account_id, consumo_total, lecturas) over distinct non-null readings."""
    return (valid_readings(readings, ["account_id"])
            .groupBy("account_id")
            .agg(F.sum("consumo_m3").alias("consumo_total"),
                 F.count(F.lit(1)).alias("lecturas")))


def with_position(df: DataFrame, order: Sequence, name: str = "posicion") -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``.

    Only for results bounded by a top-k limit: the window runs in one task.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_consuming_accounts(readings: DataFrame, k: int = 20) -> DataFrame:
    """The k accounts with the largest total consumption, with posicion 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k plus a merge of
    k rows per partition, never a global sort.
    """
    order = [F.col("total").desc(), F.col("account_id").asc()]
    top = (consumption_by_account(readings)
           .select("account_id", F.col("consumo_total").alias("total"), "lecturas")
           .orderBy(*order).limit(k))
    return with_position(top, order).select("posicion", "account_id", "total", "lecturas")


def local_load_time(readings: DataFrame) -> DataFrame:
    """(reading_id, fecha_carga_local): UTC load time at fixed UTC-6, one row per reading."""
    return (distinct_readings(readings, ["fecha_carga"])
            .select("reading_id", local_timestamp("fecha_carga").alias("fecha_carga_local")))


def quality_report(resolver: ZoneResolver, readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """(regla, filas) counting raw rows that break each data-quality rule.

    Three scans of only the needed columns: rule counts by raw zone text,
    copies per reading_id, and rows per account_id checked against accounts
    after aggregation (so the anti-join sees one row per account, not per
    reading).
    """
    late = (local_timestamp("fecha_carga")
            > F.col("fecha_lectura") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"))
    c = F.col("consumo_m3")
    by_raw = readings.groupBy("alcaldia").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(c.isNull()).alias("consumo_nulo"),
        F.count_if(c < 0).alias("consumo_negativo"),
        F.count_if(c == 0).alias("consumo_cero"),
        F.count_if(late).alias("tardia"),
    )
    keyed = resolver.with_key(by_raw, "alcaldia", "zona")
    rules = keyed.agg(
        F.sum("consumo_nulo").alias("consumo_nulo"),
        F.sum("consumo_negativo").alias("consumo_negativo"),
        F.sum("consumo_cero").alias("consumo_cero"),
        F.sum(F.when(F.col("zona").isNull(), F.col("filas")).otherwise(0)).alias("zona_desconocida"),
        F.sum("tardia").alias("tardia"),
    )
    repeated = (readings.groupBy("reading_id").agg(F.count(F.lit(1)).alias("n"))
                .agg(F.sum(F.col("n") - 1).alias("repetida")))
    unknown_account = (readings.groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
                       .join(accounts.select("account_id"), "account_id", "left_anti")
                       .agg(F.sum("n").alias("cuenta_desconocida")))
    one_row = attach_one_row(attach_one_row(rules, repeated), unknown_account)
    order = ["consumo_nulo", "consumo_negativo", "consumo_cero", "repetida",
             "zona_desconocida", "tardia", "cuenta_desconocida"]
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("regla"),
                 F.coalesce(F.col(name), F.lit(0)).cast("long").alias("filas"))
        for name in order])).alias("r"))
    return stacked.select("r.regla", "r.filas")


READING_COLUMNS = ["reading_id", "account_id", "alcaldia", "fecha_lectura", "consumo_m3",
                   "tipo_lectura", "fecha_carga"]


def tag_readings(resolver: ZoneResolver, readings: DataFrame) -> DataFrame:
    """Readings, copies included, with ``zona`` (borough key or null) and ``motivo`` (null when
    usable, else ``consumo_nulo`` or ``zona_desconocida``; null consumption wins)."""
    keyed = resolver.with_key_by_spelling(readings, "alcaldia", "zona")
    reason = (F.when(F.col("consumo_m3").isNull(), F.lit("consumo_nulo"))
               .when(F.col("zona").isNull(), F.lit("zona_desconocida")))
    return keyed.withColumn("motivo", reason)


def split_tagged(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) from :func:`tag_readings` output, each without copies.

    clean: usable readings with ``alcaldia`` replaced by the borough key, other
    columns unchanged; rejected: the raw columns plus ``motivo``.
    """
    clean = (tagged.where(F.col("motivo").isNull())
                   .select("reading_id", "account_id", F.col("zona").alias("alcaldia"),
                           "fecha_lectura", "consumo_m3", "tipo_lectura", "fecha_carga"))
    rejected = tagged.where(F.col("motivo").isNotNull()).select(*READING_COLUMNS, "motivo")
    return clean.distinct(), rejected.distinct()


# A reading gap longer than this many days spans two bimonthly billing periods.
GAP_DAYS = 120


def reading_gaps(readings: DataFrame, accounts: DataFrame, min_gap_days: int = GAP_DAYS) -> DataFrame:
    """Accounts whose meter went silent for more than ``min_gap_days``, for good included.

    The feed ends on the last day of any reading; a meter silent until then has its
    last gap up to that day.

    Works on the distinct (account, reading day) pairs, so even the bulk
    account contributes at most one row per day and the per-account window
    is bounded by the calendar, not by its number of readings.
    Columns: account_id, alcaldia, huecos (gaps over the limit), dias_hueco
    (longest gap in days), desde and hasta (the days around the longest gap;
    the earliest such gap on ties).
    """
    days = (valid_readings(readings, ["account_id", "fecha_lectura"])
            .select("account_id", F.to_date("fecha_lectura").alias("dia")).distinct())
    end = days.agg(F.max("dia").alias("dia"))  # one row
    lasts = attach_one_row(days.select("account_id").distinct(), end)
    days = days.unionByName(lasts.select("account_id", "dia")).distinct()
    w = Window.partitionBy("account_id").orderBy("dia")
    gaps = (days.select("account_id", F.lag("dia").over(w).alias("desde"), F.col("dia").alias("hasta"))
                .where(F.col("desde").isNotNull())
                .withColumn("dias", F.datediff("hasta", "desde"))
                .where(F.col("dias") > min_gap_days))
    longest = gaps.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("huecos"),
        F.max_by(F.struct("dias", "desde", "hasta"),
                 F.struct(F.col("dias"), F.negative(F.unix_date("desde")))).alias("g"))
    return (longest.join(accounts.select("account_id", "alcaldia"), "account_id", "left")
                   .select("account_id", "alcaldia", F.col("huecos").cast("long").alias("huecos"),
                           F.col("g.dias").alias("dias_hueco"), F.col("g.desde").alias("desde"),
                           F.col("g.hasta").alias("hasta")))


def account_consumption_trend(readings: Sequence[DataFrame]) -> DataFrame:
    """Monthly consumption of each account with its change against a year earlier.

    ``readings`` are tables whose reading_ids are independent. Every month's total is also
    sent to the same month of the next year, where one more aggregate brings both together:
    no self-join, and months with only an earlier value appear with zero consumption.
    """
    counted = reduce(DataFrame.unionByName, [
        valid_readings(r, ["account_id", "fecha_lectura"]) for r in readings])
    months = (counted.groupBy("account_id", F.trunc(F.col("fecha_lectura").cast("date"), "month")
                              .alias("mes"))
              .agg(F.sum("consumo_m3").alias("consumo"), F.count("*").alias("lecturas")))
    both = F.inline(F.array(
        F.struct("mes", "consumo", "lecturas", F.lit(None).cast("double").alias("anterior")),
        F.struct(F.add_months("mes", 12).alias("mes"), F.lit(None).cast("double").alias("consumo"),
                 F.lit(None).cast("long").alias("lecturas"), F.col("consumo").alias("anterior"))))
    last = counted.agg(F.trunc(F.max("fecha_lectura").cast("date"), "month").alias("ultimo"))
    rows = (months.select("account_id", both).groupBy("account_id", "mes")
            .agg(F.coalesce(F.max("consumo"), F.lit(0.0)).alias("consumo"),
                 F.coalesce(F.max("lecturas"), F.lit(0)).cast("long").alias("lecturas"),
                 F.max("anterior").alias("consumo_anterior")))
    change = F.col("consumo") - F.col("consumo_anterior")
    return (attach_one_row(rows, last).where(F.col("mes") <= F.col("ultimo"))
            .select("account_id", "mes", "consumo", "lecturas", "consumo_anterior",
                    change.alias("cambio"),
                    F.when(F.col("consumo_anterior") > 0, 100 * change / F.col("consumo_anterior"))
                    .alias("cambio_pct")))
