"""Incremental zone master: fold newly landed readings and reports into stored totals.

The feeds are handled in slices by load time (``fecha_carga``) and report time
(``fecha_reporte``). A run first counts the rows of every slice; a slice with
more rows than at its last commit has news, whether it is the newest slice or
an old one that was filled in later. For each of these the job

1. drops rows whose reading_id / folio is already in the ledger of that slice
   (copies share their load time, so no other slice can hold them),
2. writes the new rows as one more part of the slice's ledger,
3. aggregates them per borough and adds them to the stored zone totals,
   replacing the rows of the zones it touched (upsert), as a new version of
   the totals,
4. re-derives the master from the totals (filling with means couples all
   zones, and the master has one row per borough), and finally
5. appends a numbered commit record naming exactly these files.

The commit with the highest number holds the current totals and master.
Nothing is overwritten or deleted. A restart redoes the uncommitted slice into
fresh files; the stopped attempt's files are never referenced by a commit. So
nothing is lost or counted twice, and after the last slice the master equals
the one built from the whole tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators import master as ms
from hidrored.operators.zones import population_by_zone
from hidrored.plans.common import Inputs, materialize
from hidrored.plans.master import BUILD_MASTER_SQL
from hidrored.sources import schemas
from hidrored.sources.store import read_appends, write_partition, write_version
from hidrored.streaming.common import stream_root

BATCH_MONTHS = 3
TOTALS_SCHEMA = "alcaldia string, consumo_total double, total_reportes long"
COMMIT_SCHEMA = ("orden int, lote int, filas long, lecturas string, reportes string, "
                 "totales string, maestro string")


def _month_index(col: str):
    return F.year(col) * 12 + F.month(col) - 1


def _bounds(index: int, months: int) -> tuple[datetime, datetime]:
    """[start, end) timestamps of the batch starting at month ``index``."""
    def at(i: int) -> datetime:
        return datetime(i // 12, i % 12 + 1, 1)
    return at(index), at(index + months)


def _commits(spark: SparkSession, root: str) -> list[dict]:
    """Commit records in the order they were made; one for each slice and landing."""
    commits = read_appends(spark, f"{root}/commits")
    return [] if commits is None else [r.asDict() for r in commits.orderBy("orden").collect()]


def _slices(readings: DataFrame, reports: DataFrame, months: int) -> dict[int, int]:
    """Rows landed so far by slice, named by its first month index."""
    start = lambda col: (_month_index(col) - _month_index(col) % months).alias("lote")
    rows = (readings.groupBy(start("fecha_carga")).count()
            .unionByName(reports.groupBy(start("fecha_reporte")).count())
            .where("lote is not null").groupBy("lote").agg(F.sum("count").alias("filas")))
    return {r["lote"]: r["filas"] for r in rows.orderBy("lote").collect()}


def incremental_master_refresh(spark: SparkSession, data_dir: str,
                               batch_months: int = BATCH_MONTHS) -> DataFrame:
    """Fold the feeds into the stored master batch by batch; return the final master."""
    inp = Inputs(spark, data_dir)
    root = stream_root(spark, "incremental_master", data_dir)
    readings = inp.table("meter_readings", "reading_id", "alcaldia", "consumo_m3", "fecha_carga")
    reports = inp.table("fault_reports", "folio", "alcaldia", "fecha_reporte")
    commits = _commits(spark, root)
    boroughs = inp.table("boroughs", "alcaldia", "superficie_km2")
    population = materialize(inp, population_by_zone(inp.resolver, inp.table("census", "alcaldia",
                                                                               "poblacion")),
                             "incremental_population")
    for lote, filas in _slices(readings, reports, batch_months).items():
        own = [c for c in commits if c["lote"] == lote]
        if own and own[-1]["filas"] == filas:
            continue
        lo, hi = (F.lit(b.isoformat(sep=" ")).cast("timestamp_ntz") for b in _bounds(lote, batch_months))
        # Range predicates on the load / report time reach the Parquet scan.
        new_r = (readings.where((F.col("fecha_carga") >= lo) & (F.col("fecha_carga") < hi))
                 .select("reading_id", "alcaldia", "consumo_m3").distinct())
        new_f = (reports.where((F.col("fecha_reporte") >= lo) & (F.col("fecha_reporte") < hi))
                 .select("folio", "alcaldia").distinct())
        if own:
            seen_r = spark.read.parquet(*[c["lecturas"] for c in own]).select("reading_id")
            seen_f = spark.read.parquet(*[c["reportes"] for c in own]).select("folio")
            new_r = new_r.join(seen_r, "reading_id", "left_anti")
            new_f = new_f.join(seen_f, "folio", "left_anti")
        r_path = write_partition(new_r, f"{root}/ledger_readings", "lote", str(lote))
        f_path = write_partition(new_f, f"{root}/ledger_reports", "lote", str(lote))
        delta = _zone_delta(inp, spark.read.parquet(r_path), spark.read.parquet(f_path))
        previous = (spark.read.schema(TOTALS_SCHEMA).parquet(commits[-1]["totales"])
                    if commits else spark.createDataFrame([], TOTALS_SCHEMA))
        t_path = write_partition(_upsert(previous, delta), f"{root}/totals", "lote", str(lote))
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(t_path)
        m_path = write_version(ms.fill_master(ms.master_from_totals(boroughs, population, totals)),
                               f"{root}/master")
        record = {"orden": len(commits), "lote": lote, "filas": filas, "lecturas": r_path,
                  "reportes": f_path, "totales": t_path, "maestro": m_path}
        write_version(spark.createDataFrame([tuple(record.values())], COMMIT_SCHEMA),
                      f"{root}/commits")
        commits.append(record)
    if not commits:
        empty = spark.createDataFrame([], TOTALS_SCHEMA)
        return ms.fill_master(ms.master_from_totals(boroughs, population, empty))
    return spark.read.schema(schemas.MASTER).parquet(commits[-1]["maestro"])


def _zone_delta(inp: Inputs, new_readings: DataFrame, new_reports: DataFrame) -> DataFrame:
    cons = (new_readings.where(F.col("consumo_m3").isNotNull())
            .groupBy("alcaldia").agg(F.sum("consumo_m3").alias("consumo_total"),
                                     F.count(F.lit(1)).alias("n")))
    cons = (inp.resolver.known_groups(cons, "alcaldia", "zona", "n")
            .groupBy("zona").agg(F.sum("consumo_total").alias("consumo_total")))
    reps = new_reports.groupBy("alcaldia").agg(F.count(F.lit(1)).alias("total_reportes"))
    reps = (inp.resolver.known_groups(reps, "alcaldia", "zona", "total_reportes")
            .groupBy("zona").agg(F.sum("total_reportes").alias("total_reportes")))
    return (cons.join(reps, "zona", "full")
                .select(F.col("zona").alias("alcaldia"), "consumo_total",
                        F.col("total_reportes").cast("long").alias("total_reportes")))


def _upsert(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Zones in ``delta`` get previous + delta; other zones keep their row."""
    p, d = previous.alias("p"), delta.alias("d")
    joined = p.join(d, "alcaldia", "full")

    def add(c: str):
        return (F.when(F.col(f"p.{c}").isNull(), F.col(f"d.{c}"))
                 .when(F.col(f"d.{c}").isNull(), F.col(f"p.{c}"))
                 .otherwise(F.col(f"p.{c}") + F.col(f"d.{c}")))

    return joined.select("alcaldia", add("consumo_total").alias("consumo_total"),
                         add("total_reportes").cast("long").alias("total_reportes"))


INCREMENTAL_MASTER_REFRESH_SQL = BUILD_MASTER_SQL
