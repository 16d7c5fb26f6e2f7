"""Jobs over stored analysis results: dashboards, rankings, history and upkeep.

Jobs that price deviations take the tariff (money per cubic metre) as a
required argument; there is no built-in tariff. Dashboard jobs read the given
``anomalias`` table; with ``published`` they include the runs that this library
published (see :mod:`hidrored.plans.analysis`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hidrored.functions.risk import DEFAULT_THRESHOLD
from hidrored.operators import reports as rp
from hidrored.operators import results as rs
from hidrored.plans.analysis import stored_anomalias
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql


def _anomalias(spark: SparkSession, data_dir: str, published: bool) -> DataFrame:
    return (stored_anomalias(spark, data_dir) if published
            else Inputs(spark, data_dir).table("anomalias"))


def filter_anomalies(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Stored result rows flagged as anomalous, as stored."""
    return rs.flagged(_anomalias(spark, data_dir, published))


FILTER_ANOMALIES_SQL = "SELECT * FROM anomalias WHERE es_anomalia"


def audit_table(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Audit table of the dashboard: rounded figures, over-consumption flag, risk."""
    return rs.audit_table(_anomalias(spark, data_dir, published))


AUDIT_TABLE_SQL = """
SELECT id, alcaldia, round_even(consumo_total::DECIMAL(38,10), 1)::DOUBLE AS consumo,
       round_even(desviacion_consumo::DECIMAL(38,10), 2)::DOUBLE AS desviacion,
       desviacion_consumo > 0 AS sobreconsumo, riesgo
FROM anomalias
"""


def admin_metrics(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Headline counts of the administrator dashboard."""
    return rs.admin_metrics(_anomalias(spark, data_dir, published).select("es_anomalia"),
                            Inputs(spark, data_dir).table("leads", "status"))


ADMIN_METRICS_SQL = """
SELECT (SELECT count(*) FROM anomalias)::BIGINT AS total_registros,
       (SELECT count_if(es_anomalia) FROM anomalias)::BIGINT AS anomalias_totales,
       (SELECT count_if(status IS NULL OR lower(trim(status)) IN ('', 'nuevo')) FROM leads)::BIGINT
           AS leads_nuevos,
       (SELECT count(*) FROM leads)::BIGINT AS leads_totales
"""


def client_metrics(spark: SparkSession, data_dir: str, *, tarifa: float,
                   published: bool = False) -> DataFrame:
    """Client dashboard: deviation totals, money at risk at ``tarifa``, Alto count."""
    return rs.client_metrics(_anomalias(spark, data_dir, published), tarifa)


CLIENT_METRICS_SQL = """
SELECT coalesce(sum(desviacion_consumo), 0.0) AS desviacion_total,
       coalesce(sum(desviacion_consumo) FILTER (WHERE desviacion_consumo > 0), 0.0)
           AS desviacion_positiva,
       coalesce(sum(desviacion_consumo) FILTER (WHERE desviacion_consumo > 0), 0.0) * {tarifa}
           AS dinero_en_riesgo,
       count_if(riesgo = 'Alto')::BIGINT AS alertas_criticas
FROM anomalias
"""


def economic_impact(spark: SparkSession, data_dir: str, *, tarifa: float) -> DataFrame:
    """Signed value of every stored deviation at ``tarifa``."""
    return rs.economic_impact(Inputs(spark, data_dir).table("anomalias"), tarifa)


ECONOMIC_IMPACT_SQL = "SELECT id, alcaldia, desviacion_consumo * {tarifa} AS impacto FROM anomalias"


def display_format(spark: SparkSession, data_dir: str, *, tarifa: float) -> DataFrame:
    """Display strings of stored rows: consumption, money at ``tarifa``, upper-case risk."""
    return rs.display_format(Inputs(spark, data_dir).table("anomalias"), tarifa)


DISPLAY_FORMAT_SQL = """
SELECT id,
       printf('%.1f', round_even(consumo_total::DECIMAL(38,10), 1)::DOUBLE) AS consumo_txt,
       format('{{:,.2f}}', round_even(desviacion_consumo::DECIMAL(38,10)
                                      * ({tarifa})::DECIMAL(38,10), 2)::DOUBLE) AS dinero_txt,
       upper(riesgo) AS riesgo_txt
FROM anomalias
"""


def reclassify_risk(spark: SparkSession, data_dir: str,
                    umbral: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Risk of every stored row under the current rule, and whether it changed."""
    return rs.reclassify_risk(Inputs(spark, data_dir).table("anomalias"), umbral)


RECLASSIFY_RISK_SQL = """
WITH a AS (
    SELECT id, riesgo,
           CASE WHEN coalesce(es_anomalia, false) AND coalesce(desviacion_consumo > 0, false)
                    THEN 'Alto'
                WHEN coalesce(es_anomalia, false) OR coalesce(desviacion_consumo > 500, false)
                    THEN 'Medio'
                ELSE 'Bajo' END AS riesgo_actual
    FROM anomalias
)
SELECT id, riesgo, riesgo_actual, riesgo IS NULL OR riesgo <> riesgo_actual AS cambio FROM a
"""


def latest_run_results(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Stored rows of the most recent analysis run, one per zone."""
    return rs.latest_run(_anomalias(spark, data_dir, published))


LATEST_RUN_CTE = """latest AS (
    SELECT * FROM anomalias
    WHERE fecha_analisis = (SELECT max(fecha_analisis) FROM anomalias)
    QUALIFY row_number() OVER (PARTITION BY alcaldia ORDER BY id DESC) = 1
)"""

LATEST_RUN_RESULTS_SQL = f"WITH {LATEST_RUN_CTE} SELECT * FROM latest"


def risk_ranking(spark: SparkSession, data_dir: str, k: int = 10,
                 published: bool = False) -> DataFrame:
    """Zones of the latest run in priority order, top k."""
    return rs.risk_ranking(rs.latest_run(_anomalias(spark, data_dir, published)), k)


RISK_RANKING_SQL = f"""
WITH {LATEST_RUN_CTE}
SELECT (row_number() OVER (ORDER BY
           CASE riesgo WHEN 'Alto' THEN 0 WHEN 'Medio' THEN 1 WHEN 'Bajo' THEN 2 ELSE 3 END,
           desviacion_consumo DESC NULLS LAST, alcaldia, id))::INTEGER AS posicion,
       id, alcaldia, riesgo, desviacion_consumo
FROM latest
ORDER BY posicion LIMIT 10
"""


def _report_counts(inp: Inputs) -> DataFrame:
    return rp.reports_per_borough(inp.resolver, inp.table("fault_reports", "alcaldia"),
                                  inp.table("boroughs", "alcaldia"))


def corroborated_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged zones of the latest run with more reports than the median borough."""
    inp = Inputs(spark, data_dir)
    return rs.corroborated(rs.latest_run(inp.table("anomalias")), _report_counts(inp))


REPORT_COUNTS_CTE = f"""{ZONE_LOOKUP_CTE},
rc AS (
    SELECT b.alcaldia, coalesce(c.n, 0) AS total_reportes
    FROM boroughs b LEFT JOIN (
        SELECT z.zona, count(*) AS n
        FROM fault_reports f JOIN zone_lookup z ON {norm_sql('f.alcaldia')} = z.spelling
        GROUP BY 1) c ON c.zona = b.alcaldia
),
med AS (SELECT quantile_cont(total_reportes, 0.5)::DOUBLE AS mediana FROM rc)"""

CORROBORATED_ANOMALIES_SQL = f"""
WITH {LATEST_RUN_CTE}, {REPORT_COUNTS_CTE}
SELECT l.alcaldia, l.id, rc.total_reportes::BIGINT AS total_reportes, med.mediana
FROM latest l JOIN rc ON rc.alcaldia = l.alcaldia CROSS JOIN med
WHERE l.es_anomalia AND rc.total_reportes > med.mediana
"""


def detection_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the latest run's flagged zones corroborated by fault reports, in percent."""
    inp = Inputs(spark, data_dir)
    return rs.detection_confidence(rs.latest_run(inp.table("anomalias")), _report_counts(inp))


DETECTION_CONFIDENCE_SQL = f"""
WITH {LATEST_RUN_CTE}, {REPORT_COUNTS_CTE},
c AS (
    SELECT count_if(l.es_anomalia) AS marcadas,
           count_if(l.es_anomalia AND coalesce(rc.total_reportes, 0) > med.mediana) AS corroboradas
    FROM latest l LEFT JOIN rc ON rc.alcaldia = l.alcaldia CROSS JOIN med
)
SELECT marcadas::BIGINT AS marcadas, corroboradas::BIGINT AS corroboradas,
       CASE WHEN marcadas = 0 THEN 0.0 ELSE 100.0 * corroboradas / marcadas END AS confianza
FROM c
"""


def repair_savings(spark: SparkSession, data_dir: str, *, tarifa: float,
                   capacidades: Sequence[float]) -> DataFrame:
    """Savings from repairing shares of the latest run's excess volume."""
    return rs.repair_savings(rs.latest_run(Inputs(spark, data_dir).table("anomalias")),
                             tarifa, capacidades)


REPAIR_SAVINGS_SQL = f"""
WITH {LATEST_RUN_CTE},
m AS (SELECT coalesce(sum(desviacion_consumo) FILTER (WHERE desviacion_consumo > 0), 0.0) AS m3
      FROM latest),
caps AS (SELECT DISTINCT unnest({{capacidades}})::DOUBLE AS capacidad)
SELECT capacidad, m3, m3 * {{tarifa}} * capacidad AS ahorro FROM caps CROSS JOIN m
"""


def zone_risk_history(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Per borough: runs, flagged runs, high-risk runs, last run and its risk."""
    return rs.zone_risk_history(_anomalias(spark, data_dir, published))


RUN_ROWS_CTE = """runs AS (
    SELECT * FROM anomalias WHERE alcaldia IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alcaldia, fecha_analisis ORDER BY id DESC) = 1
)"""

ZONE_RISK_HISTORY_SQL = f"""
WITH {RUN_ROWS_CTE},
last AS (
    SELECT alcaldia, riesgo AS ultimo_riesgo FROM runs
    QUALIFY row_number() OVER (PARTITION BY alcaldia ORDER BY fecha_analisis DESC) = 1
)
SELECT r.alcaldia, count(*)::BIGINT AS corridas, count_if(r.es_anomalia)::BIGINT AS marcadas,
       count_if(r.riesgo = 'Alto')::BIGINT AS alto, max(r.fecha_analisis) AS ultima_corrida,
       any_value(l.ultimo_riesgo) AS ultimo_riesgo
FROM runs r JOIN last l ON l.alcaldia = r.alcaldia
GROUP BY r.alcaldia
"""


def risk_transitions(spark: SparkSession, data_dir: str, published: bool = False) -> DataFrame:
    """Changes of a borough's risk level between consecutive runs."""
    return rs.risk_transitions(_anomalias(spark, data_dir, published))


RISK_TRANSITIONS_SQL = f"""
WITH {RUN_ROWS_CTE},
p AS (
    SELECT alcaldia, fecha_analisis AS fecha, riesgo,
           lag(fecha_analisis) OVER w AS fecha_anterior, lag(riesgo) OVER w AS riesgo_anterior
    FROM runs WHERE riesgo IS NOT NULL
    WINDOW w AS (PARTITION BY alcaldia ORDER BY fecha_analisis)
)
SELECT alcaldia, fecha_anterior, riesgo_anterior, fecha, riesgo FROM p
WHERE riesgo_anterior IS NOT NULL AND riesgo_anterior <> riesgo
"""


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay stored rows as inserts that skip an already stored (zone, run time)."""
    return rs.insert_if_absent(Inputs(spark, data_dir).table("anomalias"))


INSERT_IF_ABSENT_SQL = """
SELECT * FROM anomalias a
WHERE a.alcaldia IS NULL OR NOT EXISTS (
    SELECT 1 FROM anomalias b
    WHERE b.alcaldia = a.alcaldia AND b.fecha_analisis = a.fecha_analisis AND b.id < a.id)
"""


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking the declared not-null and unique rules of the stored tables."""
    inp = Inputs(spark, data_dir)
    tables = {"leads": inp.table("leads", "id", "nombre", "email"),
              "anomalias": inp.table("anomalias", "id", "alcaldia"),
              "accounts": inp.table("accounts", "account_id")}
    return rs.constraint_violations(tables)


def _not_null_sql(t: str, c: str) -> str:
    return f"SELECT '{t}' AS tabla, '{c}' AS columna, 'not_null' AS regla, " \
           f"count_if({c} IS NULL)::BIGINT AS filas FROM {t}"


def _unique_sql(t: str, c: str) -> str:
    return (f"SELECT '{t}', '{c}', 'unique', coalesce(sum(n) FILTER (WHERE n > 1), 0)::BIGINT "
            f"FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c})")


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _not_null_sql(t, c) if r == "not_null" else _unique_sql(t, c)
    for t, c, r in rs.CONSTRAINT_RULES)
