"""Account-grain jobs: master, features, segments, anomaly flags, regression, risk.

Every job here starts from the account master built from the raw tables,
written to the job store and read back, so the iterative fits scan a stored
table rather than re-running the reading aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.functions.time import local_instant, parse_instant
from hidrored.operators import master as ms
from hidrored.operators import regression as rg
from hidrored.operators import scoring as sc
from hidrored.operators.model_store import load_models, save_models
from hidrored.operators.pca import project
from hidrored.operators.readings import with_position
from hidrored.operators.reports import reports_by_account
from hidrored.operators.stats import attach_one_row, exact_median, exact_quantile_value
from hidrored.plans.common import Inputs, materialize
from hidrored.sources.store import read_latest, write_partition, write_version

KEY = "account_id"
SPEC = sc.ACCOUNT_SPEC


def _unfilled_account_master(inp: Inputs, readings: str = "meter_readings") -> DataFrame:
    """Account master of a readings table before filling, stored once (the reading
    aggregation runs once)."""
    raw = ms.account_master_unfilled(
        inp.resolver, inp.table("accounts", "account_id", "alcaldia", "habitantes"),
        inp.table("boroughs", "alcaldia", "superficie_km2"),
        inp.table("census", "alcaldia", "poblacion"),
        inp.table(readings, "reading_id", "account_id", "consumo_m3"),
        inp.table("fault_reports", "account_id"))
    return materialize(inp, raw, f"account_master_unfilled_{readings}")


def account_master_table(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Build the account master from raw tables, store it and return it read back.

    The unfilled master is stored first, so the reading aggregation runs once
    and the fill reads a table of one row per account.
    """
    return materialize(inp, ms.fill_account_master(_unfilled_account_master(inp)),
                       "account_master")


def account_features(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Account master plus z-scores of the detection features, stored and read back.

    Filled and standardised from the stored unfilled master in one write;
    iterative fits cache their own narrow projection of it while they run.
    """
    master = ms.fill_account_master(_unfilled_account_master(inp))
    return materialize(inp, sc.with_zscores(master), "account_features")


def build_account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-account consumption, reports, household size, zone density and per-capita use."""
    return account_master_table(spark, Inputs(spark, data_dir))


# Account master in SQL: per-account aggregates joined onto accounts, ratios,
# then every null measure set to its mean.
ACCOUNT_MASTER_CTE = """
zl AS (
    SELECT b.alcaldia AS spelling, b.alcaldia AS zona FROM boroughs b
    WHERE b.alcaldia NOT IN (SELECT alias FROM zone_aliases)
    UNION ALL
    SELECT a.alias, a.alcaldia FROM zone_aliases a JOIN boroughs b ON a.alcaldia = b.alcaldia
),
r AS (SELECT DISTINCT reading_id, account_id, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
cons AS (SELECT account_id, sum(consumo_m3) AS consumo_total FROM r GROUP BY 1),
reps AS (SELECT account_id, count(*) AS n FROM fault_reports WHERE account_id IS NOT NULL
         GROUP BY 1),
pop AS (SELECT z.zona, c.poblacion FROM census c
        JOIN zl z ON trim(regexp_replace(upper(strip_accents(c.alcaldia)), '\\s+', ' ', 'g'))
                     = z.spelling),
dens AS (SELECT b.alcaldia,
                CASE WHEN b.superficie_km2 = 0 THEN NULL ELSE p.poblacion / b.superficie_km2 END
                    AS densidad_poblacional
         FROM boroughs b LEFT JOIN pop p ON p.zona = b.alcaldia),
raw AS (
    SELECT a.account_id, a.alcaldia, a.habitantes, c.consumo_total,
           coalesce(rp.n, 0)::BIGINT AS total_reportes,
           CASE WHEN a.habitantes = 0 THEN NULL ELSE c.consumo_total / a.habitantes END
               AS consumo_per_capita,
           d.densidad_poblacional
    FROM accounts a LEFT JOIN cons c USING (account_id) LEFT JOIN reps rp USING (account_id)
    LEFT JOIN dens d ON d.alcaldia = a.alcaldia
),
am AS (
    SELECT account_id, alcaldia,
           coalesce(habitantes, floor(avg(habitantes) OVER ())::INTEGER) AS habitantes,
           coalesce(consumo_total, avg(consumo_total) OVER ()) AS consumo_total,
           total_reportes,
           coalesce(consumo_per_capita, avg(consumo_per_capita) OVER ()) AS consumo_per_capita,
           coalesce(densidad_poblacional, avg(densidad_poblacional) OVER ())
               AS densidad_poblacional
    FROM raw
)"""

BUILD_ACCOUNT_MASTER_SQL = f"WITH {ACCOUNT_MASTER_CTE} SELECT * FROM am"


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores (population deviation) of the three detection features per account."""
    return account_features(spark, Inputs(spark, data_dir)).select(KEY, *sc.Z_FEATURES)


STANDARDIZE_FEATURES_SQL = f"""
WITH {ACCOUNT_MASTER_CTE},
s AS (SELECT avg(consumo_per_capita) AS m1, stddev_pop(consumo_per_capita) AS s1,
             avg(densidad_poblacional) AS m2, stddev_pop(densidad_poblacional) AS s2,
             avg(total_reportes) AS m3, stddev_pop(total_reportes) AS s3 FROM am)
SELECT account_id,
       CASE WHEN s1 = 0 THEN 0.0 ELSE (consumo_per_capita - m1) / s1 END AS z_consumo_per_capita,
       CASE WHEN s2 = 0 THEN 0.0 ELSE (densidad_poblacional - m2) / s2 END AS z_densidad_poblacional,
       CASE WHEN s3 = 0 THEN 0.0 ELSE (total_reportes - m3) / s3 END AS z_total_reportes
FROM am CROSS JOIN s
"""


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 3, starts: int = 10) -> DataFrame:
    """Segment of every account: k-means (k-means++ starts, best of ``starts``) on z-scores."""
    feats = account_features(spark, Inputs(spark, data_dir))
    return sc.segments(feats.select(KEY, *sc.Z_FEATURES), KEY, k, starts)


def elbow_curve(spark: SparkSession, data_dir: str, max_k: int = 10, starts: int = 10) -> DataFrame:
    """Best k-means inertia for k = 1..max_k on the account z-scores."""
    feats = account_features(spark, Inputs(spark, data_dir))
    return sc.elbow(feats.select(KEY, *sc.Z_FEATURES), KEY, max_k, starts)


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal components of the account z-scores."""
    feats = account_features(spark, Inputs(spark, data_dir))
    return project(feats, list(sc.Z_FEATURES), [KEY], 2)


def isolation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score per account (100 trees, 256-row samples); higher is more isolated."""
    feats = account_features(spark, Inputs(spark, data_dir))
    return sc.isolation_scores(feats.select(KEY, *sc.Z_FEATURES), KEY)


def flag_anomalies(spark: SparkSession, data_dir: str,
                   contamination: float = sc.DEFAULT_CONTAMINATION) -> DataFrame:
    """-1 for the most isolated ``contamination`` share of accounts, else 1."""
    inp = Inputs(spark, data_dir)
    feats = account_features(spark, inp)
    scores = materialize(inp, sc.isolation_scores(feats.select(KEY, *sc.Z_FEATURES), KEY),
                         "account_scores")
    return sc.flag_from_scores(scores, KEY, contamination)


def _fit(spark: SparkSession, inp: Inputs) -> tuple[DataFrame, rg.LinearFit]:
    master = account_master_table(spark, inp)
    return master, rg.fit_ols(master, SPEC.target, list(SPEC.regressors))


def fit_expected_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS coefficients of consumption on household size and zone density."""
    _, fit = _fit(spark, Inputs(spark, data_dir))
    return spark.createDataFrame(
        [(fit.intercept, fit.coefficients[0], fit.coefficients[1], fit.n)],
        "intercepto double, coef_habitantes double, coef_densidad double, n long")


_OLS_CTE = """
mo AS (SELECT avg(habitantes) AS mx1, avg(densidad_poblacional) AS mx2, avg(consumo_total) AS my,
              var_pop(habitantes) AS s11, var_pop(densidad_poblacional) AS s22,
              covar_pop(habitantes, densidad_poblacional) AS s12,
              covar_pop(habitantes, consumo_total) AS s1y,
              covar_pop(densidad_poblacional, consumo_total) AS s2y, count(*) AS n FROM am),
co AS (SELECT (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b1,
              (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS b2, mx1, mx2, my, n FROM mo),
fit AS (SELECT my - b1 * mx1 - b2 * mx2 AS b0, b1, b2, n FROM co)"""

FIT_EXPECTED_CONSUMPTION_SQL = f"""
WITH {ACCOUNT_MASTER_CTE}, {_OLS_CTE}
SELECT b0 AS intercepto, b1 AS coef_habitantes, b2 AS coef_densidad, n::BIGINT AS n FROM fit
"""


def consumption_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected consumption and deviation from it for every account."""
    master, fit = _fit(spark, Inputs(spark, data_dir))
    return rg.with_expected(master, fit).select(KEY, "consumo_total", "consumo_teorico_esperado",
                                                "desviacion_consumo")


CONSUMPTION_DEVIATION_SQL = f"""
WITH {ACCOUNT_MASTER_CTE}, {_OLS_CTE}
SELECT account_id, consumo_total, b0 + b1 * habitantes + b2 * densidad_poblacional
           AS consumo_teorico_esperado,
       consumo_total - (b0 + b1 * habitantes + b2 * densidad_poblacional) AS desviacion_consumo
FROM am CROSS JOIN fit
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample mean absolute error and R-squared of the expected-consumption fit."""
    master, fit = _fit(spark, Inputs(spark, data_dir))
    return rg.regression_metrics(rg.with_expected(master, fit))


REGRESSION_METRICS_SQL = f"""
WITH {ACCOUNT_MASTER_CTE}, {_OLS_CTE},
d AS (SELECT consumo_total, consumo_total - (b0 + b1 * habitantes + b2 * densidad_poblacional)
             AS dev FROM am CROSS JOIN fit)
SELECT avg(abs(dev)) AS mae,
       CASE WHEN var_pop(consumo_total) = 0 THEN NULL
            ELSE 1 - sum(dev * dev) / (var_pop(consumo_total) * count(*)) END AS r2,
       count(*)::BIGINT AS n
FROM d
"""


def scored_accounts(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Every account with cluster, score, flag, expected consumption, deviation and risk.

    Fits on the stored feature table, then one narrow pass (no join) applies
    the models; the scored table is stored before the flag threshold is
    chosen from its scores.
    """
    feats = account_features(spark, inp)
    models = sc.fit_models(feats, SPEC)
    scored = materialize(inp, sc.apply_models(feats, models), "account_scored")
    return sc.finish(scored, models, SPEC)


ACCOUNT_RESULT_COLUMNS = [KEY, "alcaldia", "cluster", "es_anomalia", "consumo_teorico_esperado",
                          "desviacion_consumo", "riesgo"]


def score_account_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full account scoring; writes the ``account_results`` table and returns it."""
    inp = Inputs(spark, data_dir)
    out = scored_accounts(spark, inp)
    return materialize(inp, out.select(*ACCOUNT_RESULT_COLUMNS, "consumo_total"),
                       "account_results").select(*ACCOUNT_RESULT_COLUMNS)


def account_risk_ranking(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top k accounts by risk level, then positive deviation, then account id."""
    scored = scored_accounts(spark, Inputs(spark, data_dir))
    order = [F.when(F.col("riesgo") == "Alto", 0).when(F.col("riesgo") == "Medio", 1)
              .otherwise(2).asc(),
             F.col("desviacion_consumo").desc(), F.col(KEY).asc()]
    top = scored.select(KEY, "alcaldia", "riesgo", "desviacion_consumo").orderBy(*order).limit(k)
    return with_position(top, order).select("posicion", KEY, "alcaldia", "riesgo",
                                            "desviacion_consumo")


def money_at_risk_by_zone(spark: SparkSession, data_dir: str, *, tarifa: float) -> DataFrame:
    """Positive deviations of each borough's accounts, priced at ``tarifa``."""
    master, fit = _fit(spark, Inputs(spark, data_dir))
    dev = F.col("desviacion_consumo")
    per_zone = (rg.with_expected(master, fit)
                .groupBy("alcaldia")
                .agg(F.coalesce(F.sum(F.when(dev > 0, dev)), F.lit(0.0)).alias("m3_excedentes"),
                     F.count_if(dev > 0).alias("cuentas")))
    return per_zone.select("alcaldia", "m3_excedentes",
                           (F.col("m3_excedentes") * F.lit(float(tarifa))).alias("dinero_en_riesgo"),
                           "cuentas")


MONEY_AT_RISK_BY_ZONE_SQL = f"""
WITH {ACCOUNT_MASTER_CTE}, {_OLS_CTE},
d AS (SELECT alcaldia, consumo_total - (b0 + b1 * habitantes + b2 * densidad_poblacional) AS dev
      FROM am CROSS JOIN fit)
SELECT alcaldia, coalesce(sum(dev) FILTER (WHERE dev > 0), 0.0) AS m3_excedentes,
       coalesce(sum(dev) FILTER (WHERE dev > 0), 0.0) * {{tarifa}} AS dinero_en_riesgo,
       count_if(dev > 0)::BIGINT AS cuentas
FROM d GROUP BY alcaldia
"""


def account_detection_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of flagged accounts with more fault reports than the median account."""
    scored = scored_accounts(spark, Inputs(spark, data_dir))
    med = scored.agg(exact_median(F.col("total_reportes")).alias("mediana"))
    rows = attach_one_row(scored.select("es_anomalia", "total_reportes"), med)
    flagged = F.col("es_anomalia") == -1
    agg = rows.agg(F.first("mediana").alias("mediana"),
                   F.count_if(flagged).alias("marcadas"),
                   F.count_if(flagged & (F.col("total_reportes") > F.col("mediana"))).alias("corroboradas"))
    return agg.select("mediana", "marcadas", "corroboradas",
                      F.coalesce(F.try_divide(F.col("corroboradas") * F.lit(100.0), F.col("marcadas")),
                                 F.lit(0.0)).alias("confianza"))


def account_segment_profiles(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Size and mean features (original units) of each k-means account segment."""
    feats = account_features(spark, Inputs(spark, data_dir))
    seg = sc.segments(feats.select(KEY, *sc.Z_FEATURES), KEY, k)
    joined = feats.select(KEY, *sc.FEATURES).join(seg, KEY)
    return (joined.groupBy("cluster")
                  .agg(F.count(F.lit(1)).alias("cuentas"),
                       F.avg("consumo_per_capita").alias("media_consumo_per_capita"),
                       F.avg("densidad_poblacional").alias("media_densidad"),
                       F.avg("total_reportes").alias("media_reportes")))


def publish_account_results(spark: SparkSession, data_dir: str, *,
                            run_instant: str | datetime) -> DataFrame:
    """Store one scoring run of all accounts, partitioned by local run date.

    The run is written as a new committed version of its date's partition,
    which replaces that date's earlier rows for every reader (the newest
    version of a date wins); other dates stay as they are. A stopped write is
    never committed, so a rerun leaves exactly one complete copy.
    """
    local = local_instant(parse_instant(run_instant))
    inp = Inputs(spark, data_dir)
    scored = scored_accounts(spark, inp)
    rows = scored.select(
        KEY, "alcaldia", "consumo_total", "desviacion_consumo",
        (F.col("es_anomalia") == -1).alias("es_anomalia"), "riesgo",
        F.lit(local.isoformat(sep=" ")).cast("timestamp_ntz").alias("fecha_analisis"))
    path = write_partition(rows, inp.store("account_results_by_date"), "fecha",
                           local.date().isoformat())
    stored = spark.read.parquet(path)
    return stored.select(KEY, "alcaldia", "consumo_total", "desviacion_consumo", "es_anomalia",
                         "riesgo", "fecha_analisis")


def reports_per_account(inp: Inputs) -> DataFrame:
    """(account_id, total_reportes) for every account, 0 when it has none."""
    reps = reports_by_account(inp.table("fault_reports", "account_id"))
    return (inp.table("accounts", "account_id").join(reps, KEY, "left")
            .select(KEY, F.coalesce("total_reportes", F.lit(0)).cast("long").alias("total_reportes")))


def approx_median_reports(spark: SparkSession, data_dir: str,
                          accuracy: int = 10_000) -> DataFrame:
    """Approximate median of per-account report counts (rank error within 1%), exact count."""
    counts = reports_per_account(Inputs(spark, data_dir))
    return counts.agg(
        F.percentile_approx("total_reportes", 0.5, accuracy).cast("double").alias("mediana"),
        F.count(F.lit(1)).alias("cuentas"))


def retrain_from_stored_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the account master, retrain all models from it and rescore every account.

    One row about the run: accounts, k-means inertia, flagged accounts, fit error and accounts
    by risk. See :func:`retrain`.
    """
    inp = Inputs(spark, data_dir)
    account_master_table(spark, inp)
    return retrain(spark, inp)


def retrain(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Fit the models on the stored account master, store them, and score with the stored ones.

    The scored accounts go to the table ``account_rescored``. A missing or empty stored master
    is an error.
    """
    master = read_latest(spark, inp.store("account_master"))
    if master is None or master.isEmpty():
        raise ValueError("no stored account master to train on")
    feats = materialize(inp, sc.with_zscores(master), "account_features")
    fitted = sc.fit_models(feats, SPEC)
    scores = materialize(inp, sc.apply_models(feats, fitted).select("score"), "training_scores")
    fitted.threshold = exact_quantile_value(scores, "score", 1.0 - SPEC.contamination)
    save_models(spark, fitted, inp.store("account_models"))
    models, _ = load_models(spark, inp.store("account_models"))
    scored = materialize(inp, sc.finish(sc.apply_models(feats, models), models, SPEC),
                         "account_rescored")
    distances = [reduce(Column.__add__, [(F.col(c) - float(x)) * (F.col(c) - float(x))
                                         for c, x in zip(sc.Z_FEATURES, centre)])
                 for centre in models.centres]
    nearest = F.least(*distances) if len(distances) > 1 else distances[0]
    level = {name.lower(): F.count_if(F.col("riesgo") == name) for name in ("Alto", "Medio", "Bajo")}
    counts = scored.agg(F.count("*").alias("cuentas"), F.sum(nearest).alias("inercia"),
                        F.count_if(F.col("es_anomalia") == -1).alias("marcadas"),
                        *(count.alias(name) for name, count in level.items()))
    return attach_one_row(counts, rg.regression_metrics(scored)).select(
        "cuentas", "inercia", "marcadas", "mae", "r2", *level)


def contamination_sweep(spark: SparkSession, data_dir: str,
                        shares: Sequence[float] = (0.05, 0.1, 0.15, 0.2, 0.25, 0.3)) -> DataFrame:
    """Accounts flagged at several anomaly shares, and how many of them reports corroborate.

    All shares use the same stored scores. A flagged account is corroborated when it has more
    fault reports than the median account.
    """
    shares = sorted({float(share) for share in shares})
    if not all(0.0 < share <= 0.5 for share in shares):
        raise ValueError("anomaly shares must lie in (0, 0.5]")
    inp = Inputs(spark, data_dir)
    feats = account_features(spark, inp)
    scores = sc.isolation_scores(feats.select(KEY, *sc.Z_FEATURES), KEY)
    scored = materialize(inp, scores.join(feats.select(KEY, "total_reportes"), KEY),
                         "account_sweep_scores")
    cuts = [exact_quantile_value(scored, "score", 1.0 - share) for share in shares]
    rows = attach_one_row(scored, scored.agg(exact_median(F.col("total_reportes")).alias("mediana")))
    flagged = [F.col("score") > F.lit(cut) for cut in cuts]
    corroborated = F.col("total_reportes") > F.col("mediana")
    totals = rows.agg(F.first("mediana").alias("mediana"), F.array(*(F.struct(
        F.lit(share).alias("contaminacion"), F.count_if(above).alias("marcadas"),
        F.count_if(above & corroborated).alias("corroboradas"))
        for share, above in zip(shares, flagged))).alias("cuentas"))
    return totals.select("mediana", F.inline("cuentas")).select(
        "contaminacion", "marcadas", "mediana", "corroboradas",
        F.coalesce(F.try_divide(F.col("corroboradas") * F.lit(100.0), F.col("marcadas")),
                   F.lit(0.0)).alias("confianza"))


def deviation_from_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's consumption against a model fitted on the archived year.

    The archive's account master and its fit are stored, and this year's master is scored with
    the stored fit. A rise that all accounts share therefore shows as positive deviations.
    """
    inp = Inputs(spark, data_dir)
    last = materialize(inp, ms.fill_account_master(
        _unfilled_account_master(inp, "readings_archive")), "account_master_last_year")
    fitted = rg.fit_ols(last, SPEC.target, list(SPEC.regressors))
    path = write_version(spark.createDataFrame(
        [(fitted.intercept, list(fitted.coefficients), fitted.n)],
        "intercepto double, coeficientes array<double>, n long"), inp.store("fit_last_year"))
    stored = spark.read.parquet(path).first()
    fit = rg.LinearFit(SPEC.target, SPEC.regressors, stored["intercepto"],
                       tuple(stored["coeficientes"]), stored["n"])
    return rg.with_expected(account_master_table(spark, inp), fit).select(
        KEY, "alcaldia", "consumo_total", "consumo_teorico_esperado", "desviacion_consumo")


# The inner query fits on the archive in place of this year's readings.
DEVIATION_FROM_LAST_YEAR_SQL = f"""
WITH {ACCOUNT_MASTER_CTE},
last AS (WITH meter_readings AS (SELECT * FROM readings_archive), {ACCOUNT_MASTER_CTE},
         {_OLS_CTE} SELECT * FROM fit)
SELECT account_id, alcaldia, consumo_total,
       b0 + b1 * habitantes + b2 * densidad_poblacional AS consumo_teorico_esperado,
       consumo_total - (b0 + b1 * habitantes + b2 * densidad_poblacional) AS desviacion_consumo
FROM am CROSS JOIN last
"""
