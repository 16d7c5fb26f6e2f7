"""Operators over stored analysis results (the ``anomalias`` table).

A run is a distinct ``fecha_analisis``. A run published twice holds two rows
per zone under different ids; the row with the largest id is the one that
counts. Per-run and per-zone selections use ``max_by`` aggregates (partial
aggregation, no sort of the whole table) rather than global windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidrored.functions import display
from hidrored.operators import tables as tbl
from hidrored.operators.stats import attach_one_row
from hidrored.functions.risk import ALTO, DEFAULT_THRESHOLD, classify_risk, risk_rank
from hidrored.operators.readings import with_position

def one_row_per_zone_and_run(anomalias: DataFrame) -> DataFrame:
    """Keep, per (alcaldia, fecha_analisis), only the row with the largest id."""
    cols = anomalias.columns
    picked = (anomalias.groupBy("alcaldia", "fecha_analisis")
                       .agg(F.max_by(F.struct(*cols), F.col("id")).alias("r")))
    return picked.select("r.*")


def latest_run(anomalias: DataFrame) -> DataFrame:
    """Rows of the run with the greatest fecha_analisis, one per zone (largest id)."""
    last = anomalias.agg(F.max("fecha_analisis").alias("__last"))
    rows = (anomalias.join(F.broadcast(last), F.col("fecha_analisis") == F.col("__last"), "left_semi"))
    return one_row_per_zone_and_run(rows).select(*anomalias.columns)


def flagged(anomalias: DataFrame) -> DataFrame:
    """Rows whose es_anomalia is true (false and null dropped)."""
    return anomalias.where(F.col("es_anomalia") == F.lit(True))


def audit_table(anomalias: DataFrame) -> DataFrame:
    """Rounded consumption (1 decimal) and deviation (2 decimals), over-consumption flag, risk."""
    dev = F.col("desviacion_consumo")
    return anomalias.select(
        "id", "alcaldia",
        display.round_half_even(F.col("consumo_total"), 1).alias("consumo"),
        display.round_half_even(dev, 2).alias("desviacion"),
        (dev > 0).alias("sobreconsumo"),
        "riesgo",
    )


def client_metrics(anomalias: DataFrame, tarifa: float) -> DataFrame:
    """Signed and positive deviation totals, money at risk and count of Alto rows."""
    dev = F.col("desviacion_consumo")
    agg = anomalias.agg(
        F.coalesce(F.sum(dev), F.lit(0.0)).alias("desviacion_total"),
        F.coalesce(F.sum(F.when(dev > 0, dev)), F.lit(0.0)).alias("desviacion_positiva"),
        F.count_if(F.col("riesgo") == F.lit(ALTO)).alias("alertas_criticas"),
    )
    return agg.select("desviacion_total", "desviacion_positiva",
                      (F.col("desviacion_positiva") * F.lit(float(tarifa))).alias("dinero_en_riesgo"),
                      "alertas_criticas")


def economic_impact(anomalias: DataFrame, tarifa: float) -> DataFrame:
    """Signed value of each stored deviation at the tariff."""
    return anomalias.select("id", "alcaldia",
                            (F.col("desviacion_consumo") * F.lit(float(tarifa))).alias("impacto"))


def display_format(anomalias: DataFrame, tarifa: float) -> DataFrame:
    """Display strings: consumption with one decimal, money at the tariff, upper-case risk."""
    return anomalias.select(
        "id",
        display.plain_decimal(F.col("consumo_total"), 1).alias("consumo_txt"),
        display.money(display.exact_product(F.col("desviacion_consumo"), tarifa)).alias("dinero_txt"),
        display.label(F.col("riesgo")).alias("riesgo_txt"),
    )


def reclassify_risk(anomalias: DataFrame, umbral: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Risk under the current rule and whether the stored level differs (or is null)."""
    actual = classify_risk(F.col("es_anomalia"), F.col("desviacion_consumo"), umbral)
    return anomalias.select(
        "id", "riesgo", actual.alias("riesgo_actual"),
        (F.col("riesgo").isNull() | (F.col("riesgo") != actual)).alias("cambio"))


def risk_ranking(latest: DataFrame, k: int = 10) -> DataFrame:
    """First k zones of a run by risk, then deviation descending, zone, id."""
    order = [risk_rank(F.col("riesgo")).asc(), F.col("desviacion_consumo").desc_nulls_last(),
             F.col("alcaldia").asc(), F.col("id").asc()]
    top = latest.select("id", "alcaldia", "riesgo", "desviacion_consumo").orderBy(*order).limit(k)
    return with_position(top, order).select("posicion", "id", "alcaldia", "riesgo",
                                            "desviacion_consumo")


def corroborated(latest: DataFrame, report_counts: DataFrame) -> DataFrame:
    """Flagged zones of a run whose report count is strictly above the median.

    ``report_counts`` has (alcaldia, total_reportes) for every borough (0 for
    none); the median is taken over it.
    """
    med = report_counts.agg(F.percentile("total_reportes", F.lit(0.5)).cast("double").alias("mediana"))
    rows = (flagged(latest).select("alcaldia", "id")
            .join(report_counts, "alcaldia", "left")
            .withColumn("total_reportes", F.coalesce("total_reportes", F.lit(0)).cast("long"))
            .transform(lambda d: attach_one_row(d, med)))
    return rows.where(F.col("total_reportes") > F.col("mediana")).select(
        "alcaldia", "id", "total_reportes", "mediana")


def detection_confidence(latest: DataFrame, report_counts: DataFrame) -> DataFrame:
    """(marcadas, corroboradas, confianza = 100 x corroboradas / marcadas or 0)."""
    marked = flagged(latest).agg(F.count(F.lit(1)).alias("marcadas"))
    corr = corroborated(latest, report_counts).agg(F.count(F.lit(1)).alias("corroboradas"))
    both = attach_one_row(marked, corr)
    return both.select("marcadas", "corroboradas",
                       F.coalesce(F.try_divide(F.col("corroboradas") * F.lit(100.0), F.col("marcadas")),
                                  F.lit(0.0)).alias("confianza"))


def repair_savings(latest: DataFrame, tarifa: float, capacidades: Sequence[float]) -> DataFrame:
    """Savings m3 x tarifa x capacidad for each distinct repair capacity in [0, 1]."""
    caps = sorted({float(c) for c in capacidades})
    bad = [c for c in caps if not 0.0 <= c <= 1.0]
    if bad:
        raise ValueError(f"repair capacities must lie in [0, 1]: {bad}")
    spark = latest.sparkSession
    cap_df = spark.createDataFrame([(c,) for c in caps], "capacidad double")
    dev = F.col("desviacion_consumo")
    m3 = latest.agg(F.coalesce(F.sum(F.when(dev > 0, dev)), F.lit(0.0)).alias("m3"))
    return (attach_one_row(cap_df, m3)
                  .select("capacidad", "m3",
                          (F.col("m3") * F.lit(float(tarifa)) * F.col("capacidad")).alias("ahorro")))


def zone_risk_history(anomalias: DataFrame) -> DataFrame:
    """Per zone: runs, flagged runs, Alto runs, last run time and its risk."""
    runs = one_row_per_zone_and_run(anomalias.where(F.col("alcaldia").isNotNull()))
    return runs.groupBy("alcaldia").agg(
        F.count(F.lit(1)).alias("corridas"),
        F.count_if(F.col("es_anomalia") == F.lit(True)).alias("marcadas"),
        F.count_if(F.col("riesgo") == F.lit(ALTO)).alias("alto"),
        F.max("fecha_analisis").alias("ultima_corrida"),
        F.max_by("riesgo", "fecha_analisis").alias("ultimo_riesgo"),
    )


def risk_transitions(anomalias: DataFrame) -> DataFrame:
    """Consecutive runs of a zone whose risk level differs."""
    runs = (one_row_per_zone_and_run(anomalias.where(F.col("alcaldia").isNotNull()))
            .where(F.col("riesgo").isNotNull()))
    w = Window.partitionBy("alcaldia").orderBy("fecha_analisis")
    paired = runs.select("alcaldia", "fecha_analisis", "riesgo",
                         F.lag("fecha_analisis").over(w).alias("fecha_anterior"),
                         F.lag("riesgo").over(w).alias("riesgo_anterior"))
    return (paired.where(F.col("riesgo_anterior").isNotNull()
                         & (F.col("riesgo_anterior") != F.col("riesgo")))
                  .select("alcaldia", "fecha_anterior", "riesgo_anterior",
                          F.col("fecha_analisis").alias("fecha"), "riesgo"))


def insert_if_absent(anomalias: DataFrame) -> DataFrame:
    """Replay rows by ascending id as inserts keyed by (alcaldia, fecha_analisis).

    A row survives when no smaller id has its key: the min-id row per key.
    Null alcaldia never matches, so those rows all survive.
    """
    cols = anomalias.columns
    keyed = anomalias.where(F.col("alcaldia").isNotNull())
    first = (keyed.groupBy("alcaldia", "fecha_analisis")
                  .agg(F.min_by(F.struct(*cols), F.col("id")).alias("r"))
                  .select("r.*"))
    return first.unionByName(anomalias.where(F.col("alcaldia").isNull()))


def admin_metrics(anomalias: DataFrame, leads: DataFrame) -> DataFrame:
    """Stored result rows, flagged rows, new leads and all leads, as one row."""
    status = F.lower(F.trim(F.col("status")))
    a = anomalias.agg(F.count(F.lit(1)).alias("total_registros"),
                      F.count_if(F.col("es_anomalia") == F.lit(True)).alias("anomalias_totales"))
    ld = leads.agg(F.count_if(F.col("status").isNull() | (status == "") | (status == "nuevo"))
                   .alias("leads_nuevos"),
                   F.count(F.lit(1)).alias("leads_totales"))
    return attach_one_row(a, ld)


# (tabla, columna, regla) rules declared on the stored tables.
CONSTRAINT_RULES = [
    ("leads", "id", "not_null"),
    ("leads", "id", "unique"),
    ("leads", "nombre", "not_null"),
    ("leads", "email", "not_null"),
    ("anomalias", "id", "not_null"),
    ("anomalias", "id", "unique"),
    ("anomalias", "alcaldia", "not_null"),
    ("accounts", "account_id", "not_null"),
    ("accounts", "account_id", "unique"),
]


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """(tabla, columna, regla, filas) for every declared rule, 0 included."""
    return tbl.constraint_violations(tables, CONSTRAINT_RULES)
