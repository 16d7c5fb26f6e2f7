"""Zone analysis runs: score the zone master, publish a run, refresh everything.

The stored ``anomalias`` table is the given table plus the runs this library
publishes. Published runs live in the job store under
``anomalias_published``, one partition per run. Publishing writes a new
committed version of the run's partition, and readers take the newest
version of each run: republishing the same instant replaces that run's rows,
and a stopped publish (never committed) leaves no partial run behind.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hidrored.functions.time import local_instant, parse_instant
from hidrored.operators import scoring as sc
from hidrored.operators.readings import with_position
from hidrored.operators.stats import attach_one_row, exact_median
from hidrored.plans.common import Inputs, materialize
from hidrored.plans.master import write_master
from hidrored.sources import schemas
from hidrored.sources.store import read_partitions, write_partition, write_version

SPEC = sc.ZONE_SPEC
PUBLISHED = "anomalias_published"
RESULT_COLUMNS = ["alcaldia", "superficie_km2", "consumo_total", "poblacion", "densidad_poblacional",
                  "consumo_per_capita", "total_reportes", "cluster_kmeans", "es_anomalia",
                  "consumo_teorico_esperado", "desviacion_consumo", "riesgo"]


def zone_results(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Build and store the master, score it, store and return the results table."""
    master = write_master(spark, inp)
    if master.limit(1).count() == 0:
        raise ValueError("the zone master is empty; nothing to score")
    feats = materialize(inp, sc.with_zscores(master), "master_features")
    models = sc.fit_models(feats, SPEC)
    scored = materialize(inp, sc.apply_models(feats, models), "master_scored")
    out = sc.finish(scored, models, SPEC).withColumnRenamed("cluster", "cluster_kmeans")
    return materialize(inp, out.select(*RESULT_COLUMNS), "results")


def score_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, anomaly flag, expected consumption, deviation and risk per borough."""
    return zone_results(spark, Inputs(spark, data_dir))


def stored_anomalias(spark: SparkSession, data_dir: str, log: str = PUBLISHED) -> DataFrame:
    """The given ``anomalias`` rows plus every run published by this library to ``log``."""
    inp = Inputs(spark, data_dir)
    base = inp.table("anomalias")
    published = read_partitions(spark, inp.store(log), "corrida")
    if published is None:
        return base
    return base.unionByName(published.select(*base.columns))


def _run_key(local: datetime) -> str:
    return local.strftime("%Y%m%dT%H%M%S%f")


def publish(spark: SparkSession, inp: Inputs, results: DataFrame, instant: datetime,
            log: str = PUBLISHED) -> DataFrame:
    """Append the results as one run of ``anomalias``; returns the appended rows."""
    local = local_instant(instant)
    run = _run_key(local)
    root = inp.store(log)
    base_ids = inp.table("anomalias", "id")
    published = read_partitions(spark, root, "corrida")
    if published is not None:
        base_ids = base_ids.unionByName(published.where(F.col("corrida") != run).select("id"))
    max_id = base_ids.agg(F.max("id").alias("m")).first()["m"] or 0
    # One row per borough: numbering them needs no more than a zone-sized window.
    rows = results.select(
        (F.lit(max_id) + F.row_number().over(Window.orderBy("alcaldia"))).cast("long").alias("id"),
        "alcaldia", F.col("poblacion").cast("long").alias("poblacion"), "consumo_total",
        "desviacion_consumo", (F.col("es_anomalia") == -1).alias("es_anomalia"), "riesgo",
        F.lit(local.isoformat(sep=" ")).cast("timestamp_ntz").alias("fecha_analisis"))
    path = write_partition(rows, root, "corrida", run)
    return spark.read.schema(schemas.ANOMALIAS).parquet(path)


def publish_results(spark: SparkSession, data_dir: str, *,
                    run_instant: str | datetime) -> DataFrame:
    """Score the zones and append the run to the stored results (idempotent per instant)."""
    inp = Inputs(spark, data_dir)
    return publish(spark, inp, zone_results(spark, inp), parse_instant(run_instant))


def refresh_analysis(spark: SparkSession, data_dir: str, *,
                     run_instant: str | datetime) -> DataFrame:
    """Rebuild the master, score it, publish the run and return a one-row run summary."""
    inp = Inputs(spark, data_dir)
    results = zone_results(spark, inp)
    appended = publish(spark, inp, results, parse_instant(run_instant))
    med = results.agg(exact_median(F.col("total_reportes")).alias("mediana")).first()["mediana"]
    flagged = F.col("es_anomalia") == -1
    summary = results.agg(
        F.count_if(flagged).alias("anomalias"),
        F.count_if(F.col("riesgo") == "Alto").alias("alertas_alto"),
        F.count_if(flagged & (F.col("total_reportes") > F.lit(med))).alias("corroboradas"))
    zonas = appended.agg(F.count(F.lit(1)).alias("zonas"),
                         F.max("fecha_analisis").alias("fecha_analisis"))
    both = attach_one_row(zonas, summary)
    return both.select(
        "fecha_analisis", "zonas", "anomalias", "alertas_alto",
        F.coalesce(F.try_divide(F.col("corroboradas") * F.lit(100.0), F.col("anomalias")),
                   F.lit(0.0)).alias("confianza"))


def published_run_dashboard(spark: SparkSession, data_dir: str, *, run_instant: str | datetime,
                            tarifa: float, log: str = PUBLISHED) -> DataFrame:
    """Publish a new run and show its zones beside their earlier results.

    One row per zone of the run in priority order: consumption, deviation, risk, money at risk
    at ``tarifa``, risk and deviation of the zone's run before, and its number of runs. The
    counts of all stored and all flagged rows go to the table ``published_run_counts``.
    ``log`` names the log of published runs to extend.
    """
    inp = Inputs(spark, data_dir)
    instant = parse_instant(run_instant)
    new = publish(spark, inp, zone_results(spark, inp), instant, log)
    stored = stored_anomalias(spark, data_dir, log)
    write_version(stored.agg(F.count("*").alias("total_registros"),
                             F.count_if("es_anomalia").alias("anomalias_totales")),
                  inp.store("published_run_counts"))
    run = F.lit(local_instant(instant).isoformat(sep=" ")).cast("timestamp_ntz")
    before = (stored.where(F.col("fecha_analisis") < run).groupBy("alcaldia")
              .agg(F.max_by(F.struct("riesgo", "desviacion_consumo"),
                            F.struct("fecha_analisis", "id")).alias("anterior"),
                   F.count_distinct("fecha_analisis").alias("anteriores")))
    level = F.when(F.col("riesgo") == "Alto", 0).when(F.col("riesgo") == "Medio", 1).otherwise(2)
    rows = with_position(new, [level, F.col("desviacion_consumo").desc(), F.col("alcaldia")])
    return rows.join(before, "alcaldia", "left").select(
        "posicion", "alcaldia", "consumo_total", "desviacion_consumo", "riesgo",
        (F.greatest("desviacion_consumo", F.lit(0.0)) * F.lit(float(tarifa)))
        .alias("dinero_en_riesgo"),
        F.col("anterior.riesgo").alias("riesgo_anterior"),
        F.col("anterior.desviacion_consumo").alias("desviacion_anterior"),
        (F.coalesce("anteriores", F.lit(0)) + 1).cast("long").alias("corridas"))
