"""Jobs over the meter-readings feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators import readings as rd
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql
from hidrored.sources.store import write_version

log = logging.getLogger(__name__)

READING_COLUMNS = ["reading_id", "account_id", "alcaldia", "fecha_lectura", "consumo_m3",
                   "tipo_lectura", "fecha_carga"]


def load_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings table: one row per reading with usable consumption and a known borough.

    Writes a new version of the clean table partitioned by month of reading
    (``mes``) and of ``meter_readings_quarantine`` (rejected readings with
    their reason). A stopped run leaves no committed version; a rerun writes
    the same table again. Returns the clean table as read back from storage.
    """
    inp = Inputs(spark, data_dir)
    clean, rejected = rd.split_tagged(rd.tag_readings(inp.resolver, inp.table("meter_readings")))
    by_month = clean.withColumn("mes", F.trunc(F.col("fecha_lectura").cast("date"), "month"))
    # Rows of a month meet in few tasks, large months in several: few files each.
    clean_path = write_version(by_month.hint("rebalance", "mes"),
                               inp.store("meter_readings_clean"), partition_by=["mes"])
    write_version(rejected, inp.store("meter_readings_quarantine"))
    return spark.read.parquet(clean_path).select(*READING_COLUMNS)


LOAD_METER_READINGS_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT * FROM meter_readings)
SELECT r.reading_id, r.account_id, z.zona AS alcaldia, r.fecha_lectura, r.consumo_m3,
       r.tipo_lectura, r.fecha_carga
FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
WHERE r.consumo_m3 IS NOT NULL
"""


def consumption_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total metered consumption and reading count per borough."""
    inp = Inputs(spark, data_dir)
    return rd.consumption_by_zone(inp.resolver, inp.table("meter_readings", "reading_id",
                                                          "alcaldia", "consumo_m3"))


CONSUMPTION_BY_ZONE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, alcaldia, consumo_m3 FROM meter_readings)
SELECT z.zona AS alcaldia, sum(r.consumo_m3) AS consumo_total, count(*)::BIGINT AS lecturas
FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
WHERE r.consumo_m3 IS NOT NULL
GROUP BY z.zona
"""


def monthly_consumption_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption, readings and metered accounts per borough and month of reading."""
    inp = Inputs(spark, data_dir)
    return rd.monthly_consumption_by_zone(
        inp.resolver,
        inp.table("meter_readings", "reading_id", "account_id", "alcaldia", "fecha_lectura",
                  "consumo_m3"))


MONTHLY_CONSUMPTION_BY_ZONE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, account_id, alcaldia, fecha_lectura, consumo_m3
      FROM meter_readings WHERE consumo_m3 IS NOT NULL)
SELECT z.zona AS alcaldia, date_trunc('month', r.fecha_lectura)::DATE AS mes,
       sum(r.consumo_m3) AS consumo, count(DISTINCT r.reading_id)::BIGINT AS lecturas,
       count(DISTINCT r.account_id)::BIGINT AS cuentas
FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling
GROUP BY 1, 2
"""


def top_consuming_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k accounts with the largest total metered consumption."""
    inp = Inputs(spark, data_dir)
    return rd.top_consuming_accounts(
        inp.table("meter_readings", "reading_id", "account_id", "consumo_m3"), k)


TOP_CONSUMING_ACCOUNTS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, consumo_m3 FROM meter_readings
           WHERE consumo_m3 IS NOT NULL),
t AS (SELECT account_id, sum(consumo_m3) AS total, count(*)::BIGINT AS lecturas
      FROM r GROUP BY account_id)
SELECT (row_number() OVER (ORDER BY total DESC, account_id))::INTEGER AS posicion,
       account_id, total, lecturas
FROM t ORDER BY total DESC, account_id LIMIT 20
"""


def local_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load time of every reading as wall-clock time at the fixed UTC-6 offset."""
    inp = Inputs(spark, data_dir)
    return rd.local_load_time(inp.table("meter_readings", "reading_id", "fecha_carga"))


LOCAL_LOAD_TIME_SQL = """
SELECT DISTINCT reading_id, fecha_carga - INTERVAL 6 HOUR AS fecha_carga_local
FROM meter_readings
"""


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the raw readings feed, one row per rule."""
    inp = Inputs(spark, data_dir)
    return rd.quality_report(
        inp.resolver,
        inp.table("meter_readings", "reading_id", "account_id", "alcaldia", "fecha_lectura",
                  "consumo_m3", "fecha_carga"),
        inp.table("accounts", "account_id"))


READING_QUALITY_REPORT_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT m.*, z.zona FROM meter_readings m
      LEFT JOIN zone_lookup z ON {norm_sql('m.alcaldia')} = z.spelling),
c AS (
    SELECT count_if(consumo_m3 IS NULL) AS consumo_nulo,
           count_if(consumo_m3 < 0) AS consumo_negativo,
           count_if(consumo_m3 = 0) AS consumo_cero,
           count(*) - count(DISTINCT reading_id) AS repetida,
           count_if(zona IS NULL) AS zona_desconocida,
           count_if(fecha_carga - INTERVAL 6 HOUR > fecha_lectura + INTERVAL 48 HOUR) AS tardia,
           count_if(account_id NOT IN (SELECT account_id FROM accounts)) AS cuenta_desconocida
    FROM r
)
SELECT 'consumo_nulo' AS regla, consumo_nulo::BIGINT AS filas FROM c
UNION ALL SELECT 'consumo_negativo', consumo_negativo::BIGINT FROM c
UNION ALL SELECT 'consumo_cero', consumo_cero::BIGINT FROM c
UNION ALL SELECT 'repetida', repetida::BIGINT FROM c
UNION ALL SELECT 'zona_desconocida', zona_desconocida::BIGINT FROM c
UNION ALL SELECT 'tardia', tardia::BIGINT FROM c
UNION ALL SELECT 'cuenta_desconocida', cuenta_desconocida::BIGINT FROM c
"""


def meter_reading_gaps(spark: SparkSession, data_dir: str,
                       min_gap_days: int = rd.GAP_DAYS) -> DataFrame:
    """Accounts whose readings stop for longer than two billing periods (broken or tampered meters)."""
    inp = Inputs(spark, data_dir)
    return rd.reading_gaps(
        inp.table("meter_readings", "reading_id", "account_id", "fecha_lectura", "consumo_m3"),
        inp.table("accounts", "account_id", "alcaldia"), min_gap_days)


METER_READING_GAPS_SQL = f"""
WITH read AS (SELECT account_id, fecha_lectura::DATE AS dia FROM meter_readings
              WHERE consumo_m3 IS NOT NULL),
d AS (SELECT account_id, dia FROM read
      UNION SELECT account_id, (SELECT max(dia) FROM read) FROM read),
g AS (SELECT account_id, lag(dia) OVER (PARTITION BY account_id ORDER BY dia) AS desde,
             dia AS hasta FROM d),
big AS (SELECT account_id, desde, hasta, (hasta - desde)::INTEGER AS dias FROM g
        WHERE desde IS NOT NULL AND hasta - desde > {rd.GAP_DAYS}),
top AS (SELECT account_id, count(*) OVER (PARTITION BY account_id) AS huecos, dias, desde, hasta
        FROM big
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY dias DESC, desde) = 1)
SELECT t.account_id, a.alcaldia, t.huecos::BIGINT AS huecos, t.dias AS dias_hueco, t.desde, t.hasta
FROM top t LEFT JOIN accounts a USING (account_id)
"""


def account_consumption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly consumption per account and its change against the same month a year earlier."""
    inp = Inputs(spark, data_dir)
    columns = ["reading_id", "account_id", "fecha_lectura", "consumo_m3"]
    return rd.account_consumption_trend([inp.table("meter_readings", *columns),
                                         inp.table("readings_archive", *columns)])


ACCOUNT_CONSUMPTION_TREND_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 0 AS t
           FROM meter_readings WHERE consumo_m3 IS NOT NULL
           UNION ALL
           SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 1
           FROM readings_archive WHERE consumo_m3 IS NOT NULL),
m AS (SELECT account_id, date_trunc('month', fecha_lectura)::DATE AS mes, sum(consumo_m3) AS consumo,
             count(*) AS lecturas FROM r GROUP BY 1, 2),
j AS (SELECT coalesce(a.account_id, b.account_id) AS account_id,
             coalesce(a.mes, (b.mes + INTERVAL 1 YEAR)::DATE) AS mes,
             coalesce(a.consumo, 0.0) AS consumo, coalesce(a.lecturas, 0)::BIGINT AS lecturas,
             b.consumo AS consumo_anterior
      FROM m a FULL JOIN m b ON a.account_id = b.account_id AND a.mes = b.mes + INTERVAL 1 YEAR)
SELECT *, consumo - consumo_anterior AS cambio,
       CASE WHEN consumo_anterior > 0
            THEN 100 * (consumo - consumo_anterior) / consumo_anterior END AS cambio_pct
FROM j WHERE mes <= (SELECT max(mes) FROM m)
"""
