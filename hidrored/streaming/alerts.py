"""Account alerts scored as readings arrive, against stored models.

On the first start the segment centres, isolation forest, regression and flag
threshold are fitted on the stored tables and saved; later starts load them.
An account part-way through its readings is compared over equal periods: its
consumption is projected from the days read so far to the length of the period
that the models were fitted on, and they were fitted on figures projected the
same way.

The readings feed is read as a stream. Copies are dropped by reading_id, and a
streaming aggregation keeps each account's running consumption and last reading
day in the state store. Every micro-batch scores the accounts it touched and
writes their rows as its own ``batch=<id>`` partition, so a replayed batch
replaces its own output. An account's newest row holds: an alert closes when a
later batch rates the account Bajo, and the alerts do not depend on how the
feed was cut into batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators import scoring as sc
from hidrored.operators.model_store import load_models, save_models
from hidrored.operators.readings import valid_readings
from hidrored.plans.accounts import account_master_table
from hidrored.plans.common import Inputs, materialize
from hidrored.sources.store import read_latest, write_version
from hidrored.streaming.common import (batch_writer, read_batches, read_feed, run_available,
                                       stream_root)

ALERT_SCHEMA = ("account_id long, alcaldia string, consumo_total double, cluster int, score double, "
                "es_anomalia int, consumo_teorico_esperado double, desviacion_consumo double, "
                "riesgo string, lote long")
ALERT_COLUMNS = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]


def _running() -> list[Column]:
    return [F.sum("consumo_m3").alias("leido"), F.max("fecha_lectura").alias("hasta")]


def _projected(rows: DataFrame, start: str, days: int, per_capita: float | None) -> DataFrame:
    """Consumption over ``days`` from what was read since ``start``, and per person."""
    read = F.greatest(F.datediff("hasta", F.lit(start).cast("date")) + 1, F.lit(1))
    rows = rows.withColumn("consumo_total", F.col("leido") * days / read)
    use = F.try_divide("consumo_total", F.col("habitantes").cast("double"))
    return rows.withColumn("consumo_per_capita", F.coalesce(use, F.lit(per_capita).cast("double")))


def _fit(spark: SparkSession, inp: Inputs, root: str) -> None:
    """Fit and save the models, and the account profile that scoring needs."""
    path = write_version(account_master_table(spark, inp).select(
        "account_id", "alcaldia", "habitantes", "total_reportes", "densidad_poblacional"),
        f"{root}/profile")
    readings = valid_readings(inp.table("meter_readings", "reading_id", "account_id", "consumo_m3",
                                        "fecha_lectura"), ["account_id", "fecha_lectura"])
    period = readings.agg(F.min("fecha_lectura").alias("a"), F.max("fecha_lectura").alias("b")).first()
    start, days = period["a"].date().isoformat(), (period["b"].date() - period["a"].date()).days + 1
    totals = readings.groupBy("account_id").agg(*_running())
    rows = materialize(inp, _projected(spark.read.parquet(path).join(totals, "account_id"),
                                       start, days, None), "alert_training")
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in sc.FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in sc.FEATURES]).first().asDict()
    rows = materialize(inp, _with_zscores(rows.fillna(
        {"consumo_per_capita": stats["m_consumo_per_capita"] or 0.0}), stats), "alert_features")
    models = sc.fit_models(rows, sc.ACCOUNT_SPEC)
    sc.finish(materialize(inp, sc.apply_models(rows, models), "alert_scores"), models,
              sc.ACCOUNT_SPEC)
    save_models(spark, models, f"{root}/models", stats=stats, start=start, days=days)


def _with_zscores(rows: DataFrame, stats: dict) -> DataFrame:
    return rows.select("*", *[
        ((F.col(c) - stats[f"m_{c}"]) / stats[f"s_{c}"] if stats[f"s_{c}"] else F.lit(0.0))
        .alias(f"z_{c}") for c in sc.FEATURES])


def stream_account_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current alerts (risk Alto or Medio), one row per account, after all landed readings."""
    inp = Inputs(spark, data_dir)
    root = stream_root(spark, "account_alerts", data_dir)
    if load_models(spark, f"{root}/models") is None:
        if inp.table("meter_readings", "account_id").isEmpty():
            return spark.createDataFrame([], ALERT_SCHEMA)
        _fit(spark, inp, root)
    models, extra = load_models(spark, f"{root}/models")
    profile, stats = read_latest(spark, f"{root}/profile"), extra["stats"]
    totals = (read_feed(spark, data_dir, "meter_readings")
              .where(F.col("consumo_m3").isNotNull())
              .dropDuplicates(["reading_id"])
              .groupBy("account_id").agg(*_running()))

    def scored(batch: DataFrame) -> DataFrame:
        rows = _projected(batch.join(profile, "account_id"), extra["start"], extra["days"],
                          stats["m_consumo_per_capita"])
        return sc.finish(sc.apply_models(_with_zscores(rows, stats), models), models,
                         sc.ACCOUNT_SPEC)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch_writer(f"{root}/scores", lambda b: scored(b).withColumn(
            "lote", F.lit(batch_id).cast("long")).select(*ALERT_COLUMNS))(batch, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(write), f"{root}/checkpoint")
    rows = read_batches(spark, f"{root}/scores")
    if rows is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    newest = rows.groupBy("account_id").agg(F.max("lote").alias("lote"))
    return (rows.join(newest, ["account_id", "lote"]).where(F.col("riesgo") != "Bajo")
                .select(*ALERT_COLUMNS))
