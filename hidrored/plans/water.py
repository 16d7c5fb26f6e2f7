"""Jobs on the water balance of the network and reservoir storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hidrored.operators import water as wt
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql


def network_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed and unaccounted-for water as volumes and shares of the water supplied."""
    inp = Inputs(spark, data_dir)
    return wt.network_efficiency(inp.table("meter_readings", "reading_id", "consumo_m3"),
                                 inp.table("sector_inflows"))


_BILLED_SUPPLIED_CTE = """r AS (SELECT DISTINCT reading_id, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
i AS (SELECT DISTINCT * FROM sector_inflows),
t AS (SELECT coalesce((SELECT sum(consumo_m3) FROM r), 0.0) AS f,
             coalesce((SELECT sum(volumen_m3) FROM i WHERE volumen_m3 IS NOT NULL), 0.0) AS s)"""

NETWORK_EFFICIENCY_SQL = f"""
WITH {_BILLED_SUPPLIED_CTE}
SELECT 'facturada' AS categoria, f AS volumen_m3,
       CASE WHEN s = 0 THEN NULL ELSE 100.0 * f / s END AS porcentaje FROM t
UNION ALL
SELECT 'no contabilizada', s - f, CASE WHEN s = 0 THEN NULL ELSE 100.0 * (s - f) / s END FROM t
"""


def unaccounted_water_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied, billed and unaccounted-for water per hydraulic sector."""
    inp = Inputs(spark, data_dir)
    return wt.unaccounted_by_sector(
        inp.table("meter_readings", "reading_id", "account_id", "consumo_m3"),
        inp.table("sector_inflows"), inp.table("accounts", "account_id", "sector_id"))


UNACCOUNTED_WATER_BY_SECTOR_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, consumo_m3 FROM meter_readings
           WHERE consumo_m3 IS NOT NULL),
i AS (SELECT DISTINCT * FROM sector_inflows),
sup AS (SELECT sector_id, sum(volumen_m3) AS s FROM i WHERE volumen_m3 IS NOT NULL GROUP BY 1),
bil AS (SELECT a.sector_id, sum(r.consumo_m3) AS f FROM r JOIN accounts a USING (account_id)
        GROUP BY 1),
sec AS (SELECT sector_id FROM sector_inflows UNION SELECT sector_id FROM accounts),
o AS (SELECT sec.sector_id, coalesce(sup.s, 0.0) AS suministro, coalesce(bil.f, 0.0) AS facturado
      FROM sec LEFT JOIN sup USING (sector_id) LEFT JOIN bil USING (sector_id)
      WHERE sec.sector_id IS NOT NULL)
SELECT sector_id, suministro, facturado, suministro - facturado AS no_contabilizada,
       CASE WHEN suministro = 0 THEN NULL
            ELSE 100.0 * (suministro - facturado) / suministro END AS pct_no_contabilizada
FROM o
"""


def unaccounted_water_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied, billed and unaccounted-for water per borough and month."""
    inp = Inputs(spark, data_dir)
    return wt.unaccounted_by_zone_month(
        inp.resolver,
        inp.table("meter_readings", "reading_id", "alcaldia", "fecha_lectura", "consumo_m3"),
        inp.table("sector_inflows"))


UNACCOUNTED_WATER_BY_ZONE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, alcaldia, fecha_lectura, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
bil AS (SELECT z.zona AS alcaldia, date_trunc('month', r.fecha_lectura)::DATE AS mes,
               sum(r.consumo_m3) AS f
        FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling GROUP BY 1, 2),
i AS (SELECT DISTINCT * FROM sector_inflows),
sup AS (SELECT alcaldia, date_trunc('month', fecha)::DATE AS mes, sum(volumen_m3) AS s
        FROM i WHERE volumen_m3 IS NOT NULL GROUP BY 1, 2),
o AS (SELECT coalesce(sup.alcaldia, bil.alcaldia) AS alcaldia, coalesce(sup.mes, bil.mes) AS mes,
             coalesce(sup.s, 0.0) AS suministro, coalesce(bil.f, 0.0) AS facturado
      FROM sup FULL OUTER JOIN bil ON sup.alcaldia = bil.alcaldia AND sup.mes = bil.mes)
SELECT alcaldia, mes, suministro, facturado, suministro - facturado AS no_contabilizada,
       CASE WHEN suministro = 0 THEN NULL ELSE 100.0 * (suministro - facturado) / suministro END AS pct
FROM o
"""


def zone_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied, billed and unaccounted-for water per borough and day, to localise losses
    sooner than the monthly balance does (billing by day of reading)."""
    inp = Inputs(spark, data_dir)
    return wt.unaccounted_by_zone_day(
        inp.resolver,
        inp.table("meter_readings", "reading_id", "alcaldia", "fecha_lectura", "consumo_m3"),
        inp.table("sector_inflows"))


ZONE_DAILY_BALANCE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, alcaldia, fecha_lectura, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
bil AS (SELECT z.zona AS alcaldia, r.fecha_lectura::DATE AS dia, sum(r.consumo_m3) AS f
        FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling GROUP BY 1, 2),
i AS (SELECT DISTINCT * FROM sector_inflows),
sup AS (SELECT alcaldia, fecha AS dia, sum(volumen_m3) AS s
        FROM i WHERE volumen_m3 IS NOT NULL GROUP BY 1, 2),
o AS (SELECT coalesce(sup.alcaldia, bil.alcaldia) AS alcaldia, coalesce(sup.dia, bil.dia) AS dia,
             coalesce(sup.s, 0.0) AS suministro, coalesce(bil.f, 0.0) AS facturado
      FROM sup FULL OUTER JOIN bil ON sup.alcaldia = bil.alcaldia AND sup.dia = bil.dia)
SELECT alcaldia, dia, suministro, facturado, suministro - facturado AS no_contabilizada,
       CASE WHEN suministro = 0 THEN NULL ELSE 100.0 * (suministro - facturado) / suministro END AS pct
FROM o
"""


def level_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean reservoir storage level with the lowest year marked."""
    return wt.level_trend(Inputs(spark, data_dir).table("reservoir_levels"))


LEVEL_TREND_SQL = """
WITH k AS (SELECT DISTINCT * FROM reservoir_levels),
y AS (SELECT year(fecha)::INTEGER AS anio, avg(nivel_pct) AS nivel_promedio,
             count(*)::BIGINT AS lecturas
      FROM k WHERE nivel_pct IS NOT NULL AND nivel_pct BETWEEN 0 AND 100 GROUP BY 1)
SELECT anio, nivel_promedio, lecturas,
       nivel_promedio = (SELECT min(nivel_promedio) FROM y) AS es_minimo
FROM y
"""


def sector_inflow_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2019 on which each sector's supply telemetry is missing, and the first one."""
    return wt.inflow_gaps(Inputs(spark, data_dir).table("sector_inflows",
                                                        "sector_id", "fecha", "volumen_m3"))


# Brute force over the full 2019 calendar of every sector.
SECTOR_INFLOW_GAPS_SQL = """
WITH s AS (SELECT DISTINCT sector_id FROM sector_inflows WHERE sector_id IS NOT NULL),
d AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE
             AS dia),
c AS (SELECT DISTINCT sector_id, fecha FROM sector_inflows WHERE volumen_m3 IS NOT NULL),
g AS (SELECT s.sector_id, d.dia FROM s CROSS JOIN d
      WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.sector_id = s.sector_id AND c.fecha = d.dia))
SELECT s.sector_id, count(g.dia)::INTEGER AS dias_sin_dato, min(g.dia) AS primer_hueco
FROM s LEFT JOIN g ON g.sector_id = s.sector_id
GROUP BY s.sector_id
"""


def sector_burst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a sector suddenly takes in far more water than in the four weeks before."""
    return wt.burst_days(Inputs(spark, data_dir).table("sector_inflows"))


SECTOR_BURST_DAYS_SQL = """
WITH i AS (SELECT DISTINCT * FROM sector_inflows),
d AS (SELECT sector_id, fecha, sum(volumen_m3) AS volumen FROM i
      WHERE volumen_m3 IS NOT NULL AND sector_id IS NOT NULL AND fecha IS NOT NULL GROUP BY 1, 2),
b AS (SELECT a.sector_id, a.fecha, a.volumen, quantile_cont(p.volumen, 0.5) AS mediana
      FROM d a JOIN d p ON p.sector_id = a.sector_id AND p.fecha BETWEEN a.fecha - 28 AND a.fecha - 1
      GROUP BY 1, 2, 3 HAVING count(*) >= 14 AND a.volumen > 1.5 * quantile_cont(p.volumen, 0.5)),
s AS (SELECT *, fecha - (row_number() OVER (PARTITION BY sector_id ORDER BY fecha))::INTEGER AS serie
      FROM b)
SELECT sector_id, fecha, volumen, mediana, volumen - mediana AS exceso,
       (row_number() OVER (PARTITION BY sector_id, serie ORDER BY fecha))::INTEGER AS racha
FROM s
"""
