"""Near-real-time aggregates of the readings and reports feeds (Structured Streaming).

Each job reads the feed as a stream, drops re-sent copies by key (the keys
seen are kept in the state store, so a copy is found however late it comes
and no row is dropped for its age), and writes every micro-batch's
partial aggregate as a new version of its own ``batch=<id>`` partition. The
checkpoint records which files and batches are done, and readers take the
newest version of each batch, so a restart neither loses nor double-counts
rows. The result is the
sum of the partial aggregates, computed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.functions.time import local_timestamp
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql
from hidrored.sources.store import read_appends, write_version
from hidrored.streaming.common import (batch_writer, read_batches, read_feed, run_available,
                                       stream_root)

# Readings count only when loaded (local time) less than this many days after
# the end of the day they were taken.
LATENESS_DAYS = 7


def _partials(spark: SparkSession, path: str, schema: str) -> DataFrame:
    parts = read_batches(spark, path)
    return spark.createDataFrame([], schema) if parts is None else parts


def day_deadline(reading_time: str):
    """End of the reading's day plus the lateness limit, as a timestamp."""
    day_end = F.date_add(F.to_date(F.col(reading_time)), 1)
    return F.date_add(day_end, LATENESS_DAYS).cast("timestamp_ntz")


def stream_zone_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily consumption per borough from the readings feed, honouring the lateness limit.

    Returns the final (alcaldia, dia, consumo, lecturas) after all landed
    files are processed, in whatever order they came. A micro-batch writes
    only its own sums. Once all landed files are read, the days whose lateness
    limit has passed are also appended once to the ``emitted`` log
    (:func:`emitted_days`).
    """
    inp = Inputs(spark, data_dir)
    root = stream_root(spark, "zone_consumption", data_dir)
    feed = read_feed(spark, data_dir, "meter_readings")
    on_time = local_timestamp("fecha_carga") < day_deadline("fecha_lectura")
    rows = (inp.resolver.with_key(feed, "alcaldia", "zona")
            .where(F.col("zona").isNotNull() & F.col("consumo_m3").isNotNull() & on_time)
            .dropDuplicates(["reading_id"]))

    def per_batch(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.col("zona").alias("alcaldia"),
                              F.to_date("fecha_lectura").alias("dia"))
                     .agg(F.sum("consumo_m3").alias("consumo"),
                          F.count(F.lit(1)).alias("lecturas"),
                          F.max(local_timestamp("fecha_carga")).alias("carga_max")))

    partials = f"{root}/partials"
    run_available(rows.writeStream.foreachBatch(batch_writer(partials, per_batch)),
                  f"{root}/checkpoint")
    emit_closed_days(spark, partials, f"{root}/emitted")
    return _daily(_partials(spark, partials, PARTIAL_SCHEMA))


PARTIAL_SCHEMA = "alcaldia string, dia date, consumo double, lecturas long, carga_max timestamp_ntz"


def _daily(parts: DataFrame) -> DataFrame:
    return (parts.groupBy("alcaldia", "dia")
                 .agg(F.sum("consumo").alias("consumo"),
                      F.sum("lecturas").cast("long").alias("lecturas")))


def emit_closed_days(spark: SparkSession, partials: str, emitted: str) -> None:
    """Append the days whose lateness limit has passed and that were not emitted yet.

    The feed arrives in load order, so once the newest local load time seen
    is past a day's limit, every later reading of that day is dropped by the
    lateness rule: the day is final. It is appended to the ``emitted`` log
    exactly once (an anti-join against what was emitted makes a replayed
    batch emit nothing twice).
    """
    parts = read_batches(spark, partials)
    if parts is None:
        return
    seen = parts.agg(F.max("carga_max").alias("m")).first()["m"]
    if seen is None:
        return
    final = closed_days(_daily(parts), seen)
    done = read_appends(spark, emitted)
    if done is not None:
        final = final.join(done.select("alcaldia", "dia"), ["alcaldia", "dia"], "left_anti")
    write_version(final, emitted)


def emitted_days(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Days emitted so far by :func:`stream_zone_consumption`, each exactly once."""
    return read_appends(spark, f"{stream_root(spark, 'zone_consumption', data_dir)}/emitted")


def closed_days(daily: DataFrame, as_of_local) -> DataFrame:
    """Rows of ``daily`` whose lateness limit has passed at local time ``as_of_local``."""
    return daily.where(day_deadline("dia") <= F.lit(as_of_local).cast("timestamp_ntz"))


def stream_fault_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report counts per borough (distinct folios, and leaks) from the reports feed."""
    inp = Inputs(spark, data_dir)
    root = stream_root(spark, "fault_report_counts", data_dir)
    feed = read_feed(spark, data_dir, "fault_reports")
    rows = (inp.resolver.with_key(feed, "alcaldia", "zona")
            .where(F.col("zona").isNotNull())
            .dropDuplicates(["folio"]))

    def per_batch(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.col("zona").alias("alcaldia"),
                              F.date_trunc("hour", "fecha_reporte").cast("timestamp_ntz").alias("hora"))
                     .agg(F.count(F.lit(1)).alias("reportes"),
                          F.count_if(F.col("tipo") == "fuga").alias("fugas")))

    run_available(rows.writeStream.foreachBatch(batch_writer(f"{root}/partials", per_batch)),
                  f"{root}/checkpoint")
    parts = _partials(spark, f"{root}/partials",
                      "alcaldia string, hora timestamp_ntz, reportes long, fugas long")
    return (parts.groupBy("alcaldia", "hora")
                 .agg(F.sum("reportes").cast("long").alias("reportes"),
                      F.sum("fugas").cast("long").alias("fugas")))


STREAM_ZONE_CONSUMPTION_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT * FROM meter_readings)
SELECT z.zona AS alcaldia, r.fecha_lectura::DATE AS dia, sum(r.consumo_m3) AS consumo,
       count(*)::BIGINT AS lecturas
FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
WHERE r.consumo_m3 IS NOT NULL
  AND r.fecha_carga - INTERVAL 6 HOUR < r.fecha_lectura::DATE + INTERVAL {LATENESS_DAYS + 1} DAY
GROUP BY 1, 2
"""

STREAM_FAULT_REPORT_COUNTS_SQL = f"""
WITH {ZONE_LOOKUP_CTE}
SELECT z.zona AS alcaldia, date_trunc('hour', f.fecha_reporte) AS hora,
       count(DISTINCT f.folio)::BIGINT AS reportes,
       count(DISTINCT f.folio) FILTER (WHERE f.tipo = 'fuga')::BIGINT AS fugas
FROM fault_reports f JOIN zone_lookup z ON {norm_sql('f.alcaldia')} = z.spelling
GROUP BY 1, 2
"""
