"""Fault-report operators: counts by zone and type, repeated reports, cleaning.

Each folio is one report; citizens often report the same problem again
minutes later under a new folio, and those re-reports count as reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidrored.operators.zones import ZoneResolver

REPEAT_WINDOW_HOURS = 2

#: Reports of leaks that are not yet repaired.
OPEN_LEAK = "tipo = 'fuga' AND estatus IN ('Abierto', 'En atencion')"


def reports_by_zone(resolver: ZoneResolver, reports: DataFrame) -> DataFrame:
    """(alcaldia, total_reportes) per known borough with at least one report."""
    by_raw = reports.groupBy("alcaldia").agg(F.count(F.lit(1)).alias("n"))
    keyed = resolver.known_groups(by_raw, "alcaldia", "zona", "n")
    return (keyed.groupBy("zona").agg(F.sum("n").cast("long").alias("total_reportes"))
                 .withColumnRenamed("zona", "alcaldia"))


def reports_per_borough(resolver: ZoneResolver, reports: DataFrame, boroughs: DataFrame) -> DataFrame:
    """(alcaldia, total_reportes) for every borough, 0 when it has none."""
    counts = reports_by_zone(resolver, reports)
    return (boroughs.select("alcaldia").join(counts, "alcaldia", "left")
                    .select("alcaldia", F.coalesce("total_reportes", F.lit(0)).cast("long")
                            .alias("total_reportes")))


def _epoch():
    """Zone-less origin for wall-clock arithmetic on timestamp_ntz columns."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _hours_between(start: str, end: str):
    """Wall-clock hours from ``start`` to ``end``; no session time zone is involved."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(3_600_000_000.0)


def reports_by_type_and_zone(resolver: ZoneResolver, reports: DataFrame) -> DataFrame:
    """(alcaldia, tipo, reportes, abiertos, horas_cierre) per known borough and type."""
    closed = F.col("fecha_cierre").isNotNull()
    by_raw = (reports.groupBy("alcaldia", "tipo")
              .agg(F.count(F.lit(1)).alias("reportes"),
                   F.count_if(~closed).alias("abiertos"),
                   F.sum(F.when(closed, _hours_between("fecha_reporte", "fecha_cierre"))).alias("horas"),
                   F.count_if(closed).alias("cerrados")))
    keyed = resolver.known_groups(by_raw, "alcaldia", "zona", "reportes")
    agg = (keyed.groupBy("zona", "tipo")
                .agg(F.sum("reportes").cast("long").alias("reportes"),
                     F.sum("abiertos").cast("long").alias("abiertos"),
                     F.sum("horas").alias("horas"),
                     F.sum("cerrados").alias("cerrados")))
    return agg.select(F.col("zona").alias("alcaldia"), "tipo", "reportes", "abiertos",
                      F.try_divide("horas", "cerrados").alias("horas_cierre"))


_SAME_PROBLEM = ["zona", "colonia", "tipo", "texto", "largo"]


def _with_previous(resolver: ZoneResolver, reports: DataFrame, window_hours: int) -> DataFrame:
    """Reports of known zones with a description, and the folio of the one that each repeats.

    Columns: folio, fecha_reporte, those of the problem, cubeta (time bucket) and folio_previo
    (null when nothing is repeated; see :func:`repeated_reports`).

    A group of identical reports can be huge, so it is split by time: each
    report falls in a bucket of ``window_hours`` and is also copied, as a
    carry-over, into the next bucket. Any match lies in the report's own
    bucket or the one before, so a ``lag`` over (group, bucket) sees every
    candidate, and no window partition spans more than two buckets of one
    group. The description enters the shuffle as its SHA-256 digest and
    length, not as text of thousands of words.
    """
    width = window_hours * 3_600_000_000
    keyed = (resolver.with_key(reports.where(F.col("descripcion").isNotNull()), "alcaldia", "zona")
             .where(F.col("zona").isNotNull())
             .select("folio", "fecha_reporte", "zona", "colonia", "tipo",
                     F.sha2(F.col("descripcion"), 256).alias("texto"),
                     F.length("descripcion").alias("largo"),
                     F.floor(F.timestamp_diff("MICROSECOND", _epoch(), F.col("fecha_reporte"))
                             / F.lit(width)).cast("long").alias("cubeta")))
    copies = keyed.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("arrastre"))
    copies = copies.withColumn("cubeta", F.col("cubeta") + F.col("arrastre"))
    w = Window.partitionBy(*_SAME_PROBLEM, "cubeta").orderBy("fecha_reporte", "folio")
    within = (F.lag("fecha_reporte").over(w)
              >= F.col("fecha_reporte") - F.expr(f"INTERVAL {window_hours} HOURS"))
    return (copies.withColumn("folio_previo", F.when(within, F.lag("folio").over(w)))
                  .where(F.col("arrastre") == 0).drop("arrastre"))


def repeated_reports(resolver: ZoneResolver, reports: DataFrame,
                     window_hours: int = REPEAT_WINDOW_HOURS) -> DataFrame:
    """(folio, folio_previo): reports that repeat an earlier one within the window.

    Two reports match when zone key, colonia and tipo are equal and the
    non-null descripcion is identical; reports are ordered by
    (fecha_reporte, folio) and the answer is the latest earlier match at
    most ``window_hours`` before.
    """
    return (_with_previous(resolver, reports, window_hours)
            .where(F.col("folio_previo").isNotNull()).select("folio", "folio_previo"))


def clean_reports(resolver: ZoneResolver, reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reports into (clean, rejected by unknown zone)."""
    cols = ["folio", "alcaldia", "colonia", "account_id", "fecha_reporte", "tipo",
            "descripcion", "estatus", "fecha_cierre"]
    keyed = resolver.with_key(reports.select(*cols), "alcaldia", "zona")
    clean = keyed.where(F.col("zona").isNotNull()).select(
        "folio", F.col("zona").alias("alcaldia"), *cols[2:])
    rejected = (keyed.where(F.col("zona").isNull()).select(*cols)
                     .withColumn("motivo", F.lit("zona_desconocida")))
    return clean, rejected


def reports_by_account(reports: DataFrame) -> DataFrame:
    """(account_id, total_reportes) for reports that name an account."""
    return (reports.where(F.col("account_id").isNotNull())
                   .groupBy("account_id").agg(F.count(F.lit(1)).alias("total_reportes")))


def repeated_report_clusters(resolver: ZoneResolver, reports: DataFrame,
                             window_hours: int = REPEAT_WINDOW_HOURS) -> DataFrame:
    """Chains of re-reports of one problem, with first and last report time.

    A cluster starts at a report with no matching report at most
    ``window_hours`` before it (see :func:`repeated_reports`) and takes every
    later matching report until the next start. Each report's start is the
    latest start at or before it in its group, found without a window over
    the whole group: first inside its own ``window_hours`` time bucket, and
    for reports ahead of their bucket's first start, from the last start of
    the nearest earlier bucket (a window over one row per bucket). Columns:
    alcaldia, colonia, tipo, folio_inicial, primer_reporte, ultimo_reporte,
    reportes, horas (last minus first, in hours).
    """
    group = _SAME_PROBLEM
    marked = _with_previous(resolver, reports, window_hours).withColumn(
        "inicio", F.when(F.col("folio_previo").isNull(), F.col("folio")))
    order = [F.col("fecha_reporte"), F.col("folio")]
    in_bucket = Window.partitionBy(*group, "cubeta").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = marked.withColumn("inicio_local", F.last("inicio", ignorenulls=True).over(in_bucket))
    last_start = (marked.where(F.col("inicio").isNotNull())
                        .groupBy(*group, "cubeta")
                        .agg(F.max_by("inicio", F.struct(*order)).alias("ultimo_inicio")))
    earlier = Window.partitionBy(*group).orderBy("cubeta").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (marked.select(*group, "cubeta").distinct()
                     .join(last_start, [*group, "cubeta"], "left")
                     .withColumn("inicio_previo",
                                 F.last("ultimo_inicio", ignorenulls=True).over(earlier))
                     .select(*group, "cubeta", "inicio_previo"))
    assigned = (local.join(buckets, [*group, "cubeta"], "left")
                     .withColumn("cluster", F.coalesce("inicio_local", "inicio_previo")))
    out = assigned.groupBy(*group, "cluster").agg(
        F.min("fecha_reporte").alias("primer_reporte"),
        F.max("fecha_reporte").alias("ultimo_reporte"),
        F.count(F.lit(1)).alias("reportes"))
    return out.select(
        F.col("zona").alias("alcaldia"), "colonia", "tipo", F.col("cluster").alias("folio_inicial"),
        "primer_reporte", "ultimo_reporte", "reportes",
        _hours_between("primer_reporte", "ultimo_reporte").alias("horas"))
