"""The monthly close: billed consumption per borough that stays as it is once a month is closed."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.functions.time import local_timestamp
from hidrored.operators.readings import valid_readings
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql
from hidrored.sources.store import read_appends, write_version

COLUMNS = ["alcaldia", "mes", "consumo_propio", "ajustes", "consumo", "lecturas_tardias"]
TABLES = ("meter_readings", "readings_archive")


def _month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def booking_month(days: int) -> Column:
    """Month in which a reading is booked when months close ``days`` days after their end.

    That of the reading, or the earliest one still open when it was loaded if that is later.
    """
    open_then = local_timestamp("fecha_carga") - F.expr(f"INTERVAL {24 * days} HOURS")
    return F.greatest(_month(F.col("fecha_lectura")), _month(open_then))


@dataclass
class Closed:
    """What earlier runs closed: everything before ``until``."""
    until: date | None
    rows: dict[date, int]        # rows of the reading tables by booking month, at the last close
    booked: list[str]            # stored readings of the closed months
    totals: list[str]            # stored totals of the closed months


def _closed(spark: SparkSession, root: str) -> Closed:
    commits = read_appends(spark, f"{root}/commits")
    found = [] if commits is None else commits.orderBy("hasta", "mes").collect()
    return Closed(found[-1]["hasta"] if found else None, {r["mes"]: r["filas"] for r in found},
                  sorted({r["lecturas"] for r in found}), sorted({r["totales"] for r in found}))


def _totals(inp: Inputs, booked: DataFrame) -> DataFrame:
    """Totals of booked readings per known borough and month, summed by raw spelling first."""
    late = F.col("tomada") < F.col("mes")
    by_raw = booked.groupBy("alcaldia", "mes").agg(
        F.sum(F.when(~late, F.col("consumo_m3"))).alias("propio"),
        F.sum(F.when(late, F.col("consumo_m3"))).alias("ajuste"),
        F.count_if(late).alias("tardias"), F.count("*").alias("n"))
    sums = (inp.resolver.known_groups(by_raw, "alcaldia", "zona", "n").groupBy("zona", "mes")
            .agg(F.coalesce(F.sum("propio"), F.lit(0.0)).alias("consumo_propio"),
                 F.coalesce(F.sum("ajuste"), F.lit(0.0)).alias("ajustes"),
                 F.sum("tardias").alias("lecturas_tardias")))
    return sums.withColumn("consumo", F.col("consumo_propio") + F.col("ajustes")).select(
        F.col("zona").alias("alcaldia"), *COLUMNS[1:])


def monthly_close(spark: SparkSession, data_dir: str, dias: int = 5) -> DataFrame:
    """Billed consumption per borough and month; later readings are adjustments of an open month.

    A month closes ``dias`` days after its end. The latest load time in the reading tables tells
    which months are closed. Their readings and totals are stored and never computed again: a
    later run only books readings that are not stored yet, in months still open. That holds too
    for readings that reach the tables after the close although their load time is before it.

    A close counts once its commit record is written, as the last step. So a run that was stopped
    leaves nothing behind that a reader would take, and the next one books the same readings.
    """
    inp = Inputs(spark, data_dir)
    root = inp.store("monthly_close", str(dias))
    closed = _closed(spark, root)
    month = booking_month(dias)

    parts, counts = [], None
    for number, name in enumerate(TABLES):
        rows = inp.table(name, "reading_id", "alcaldia", "fecha_lectura", "consumo_m3", "fecha_carga")
        count = rows.groupBy(month.alias("mes")).agg(
            F.count("*").alias("filas"), F.max(local_timestamp("fecha_carga")).alias("cargada"))
        counts = count if counts is None else counts.unionByName(count)
        parts.append((number, rows))
    # One row for each month.
    found = counts.groupBy("mes").agg(
        F.sum("filas").alias("filas"),
        _month(F.max("cargada") - F.expr(f"INTERVAL {24 * dias} HOURS")).alias("abierto")).collect()
    until = max((r["abierto"] for r in found), default=None)
    if until is None:
        return spark.createDataFrame([], "alcaldia string, mes date, consumo_propio double, "
                                         "ajustes double, consumo double, lecturas_tardias long")

    news = month.isNotNull()
    if closed.until:
        changed = [r["mes"] for r in found if r["mes"] < closed.until
                   and r["filas"] != closed.rows.get(r["mes"])]
        news = (month >= F.lit(closed.until)) | month.isin(changed)
    readings = None
    for number, rows in parts:
        fresh = (valid_readings(rows.where(news), ["alcaldia", "fecha_lectura", "fecha_carga"])
                 .select(F.lit(number).alias("tabla"), "reading_id", "alcaldia", "consumo_m3",
                         _month(F.col("fecha_lectura")).alias("tomada"), month.alias("mes")))
        readings = fresh if readings is None else readings.unionByName(fresh)
    if closed.until:
        stored = spark.read.parquet(*closed.booked).select("tabla", "reading_id")
        if changed:
            readings = readings.join(stored, ["tabla", "reading_id"], "left_anti")
        readings = readings.withColumn("mes", F.greatest("mes", F.lit(closed.until)))

    if closed.until is None or until > closed.until:
        booked = write_version(readings.where(F.col("mes") < F.lit(until)), f"{root}/readings")
        totals = write_version(_totals(inp, spark.read.parquet(booked)), f"{root}/totals")
        record = [(r["mes"], r["filas"], until, booked, totals) for r in found if r["mes"] < until]
        if record:
            write_version(spark.createDataFrame(record, "mes date, filas long, hasta date, "
                                                        "lecturas string, totales string").coalesce(1),
                          f"{root}/commits")
            closed.totals.append(totals)
    still_open = _totals(inp, readings.where(F.col("mes") >= F.lit(until)))
    if not closed.totals:
        return still_open
    return spark.read.parquet(*closed.totals).select(*COLUMNS).unionByName(still_open)


MONTHLY_CLOSE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, alcaldia, fecha_lectura, fecha_carga, consumo_m3, 0 AS tabla
      FROM meter_readings WHERE consumo_m3 IS NOT NULL
      UNION ALL SELECT DISTINCT reading_id, alcaldia, fecha_lectura, fecha_carga, consumo_m3, 1
      FROM readings_archive WHERE consumo_m3 IS NOT NULL),
b AS (SELECT z.zona, consumo_m3, date_trunc('month', fecha_lectura)::DATE AS tomada,
             greatest(date_trunc('month', fecha_lectura),
                      date_trunc('month', fecha_carga - INTERVAL 126 HOUR))::DATE AS mes
      FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling)
SELECT zona AS alcaldia, mes, coalesce(sum(consumo_m3) FILTER (tomada = mes), 0) AS consumo_propio,
       coalesce(sum(consumo_m3) FILTER (tomada < mes), 0) AS ajustes, sum(consumo_m3) AS consumo,
       count(*) FILTER (tomada < mes) AS lecturas_tardias
FROM b GROUP BY 1, 2
"""
