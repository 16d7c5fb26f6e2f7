"""Jobs that look for leaks and irregular use: suspects, repairs, and where to inspect first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hidrored.operators import leaks as lk
from hidrored.operators import water as wt
from hidrored.operators.stats import group_medians, in_ranges
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, materialize, norm_sql
from hidrored.plans.water import UNACCOUNTED_WATER_BY_SECTOR_SQL


def peer_consumption_outliers(spark: SparkSession, data_dir: str, umbral: float = 5.0) -> DataFrame:
    """Accounts that use far more or far less water per person than comparable accounts.

    Peers share borough and tariff; ``umbral`` is the distance from their median in median
    deviations. Suspects for leaks or irregular extraction.
    """
    inp = Inputs(spark, data_dir)
    per_person = materialize(inp, lk.consumption_per_person(
        inp.table("meter_readings", "reading_id", "account_id", "consumo_m3"),
        inp.table("accounts", "account_id", "alcaldia", "tarifa", "habitantes")), "account_per_person")
    medians = materialize(inp, group_medians(per_person, lk.PEERS, "consumo_per_capita", "mediana"),
                          "peer_medians")
    distances = lk.distance_to_peers(per_person, medians)
    spread = group_medians(distances, lk.PEERS, "distancia", "dispersion")
    return lk.peer_outliers(distances, spread, umbral)


PEER_CONSUMPTION_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, consumo_m3 FROM meter_readings
           WHERE consumo_m3 IS NOT NULL),
t AS (SELECT account_id, sum(consumo_m3) AS total FROM r GROUP BY 1),
p AS (SELECT a.account_id, a.alcaldia, a.tarifa, t.total / a.habitantes AS consumo_per_capita
      FROM t JOIN accounts a USING (account_id) WHERE a.habitantes > 0),
m AS (SELECT alcaldia, tarifa, quantile_cont(consumo_per_capita, 0.5) AS mediana FROM p GROUP BY 1, 2),
d AS (SELECT alcaldia, tarifa, quantile_cont(abs(consumo_per_capita - mediana), 0.5) AS dispersion
      FROM p JOIN m USING (alcaldia, tarifa) GROUP BY 1, 2)
SELECT account_id, alcaldia, tarifa, consumo_per_capita, mediana, dispersion,
       (consumo_per_capita - mediana) / dispersion AS veces
FROM p JOIN m USING (alcaldia, tarifa) JOIN d USING (alcaldia, tarifa)
WHERE dispersion > 0 AND abs((consumo_per_capita - mediana) / dispersion) > 5
"""

_READING_TIMES = ["reading_id", "account_id", "fecha_lectura", "consumo_m3"]


def leak_repair_effect(spark: SparkSession, data_dir: str, dias: int = 60) -> DataFrame:
    """Consumption of an account before a leak was reported and after it was repaired."""
    inp = Inputs(spark, data_dir)
    return lk.repair_effect(
        inp.table("fault_reports", "folio", "account_id", "tipo", "fecha_reporte", "fecha_cierre"),
        [inp.table("meter_readings", *_READING_TIMES), inp.table("readings_archive", *_READING_TIMES)],
        dias)


LEAK_REPAIR_EFFECT_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 0 AS tabla
           FROM meter_readings WHERE consumo_m3 IS NOT NULL
           UNION ALL SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 1
           FROM readings_archive WHERE consumo_m3 IS NOT NULL),
f AS (SELECT folio, account_id, fecha_reporte, fecha_cierre FROM fault_reports
      WHERE tipo = 'fuga' AND account_id IS NOT NULL AND fecha_cierre IS NOT NULL
        AND fecha_cierre + INTERVAL 1440 HOUR <= (SELECT max(fecha_lectura) FROM meter_readings)),
b AS (SELECT f.folio, count(*) AS n, sum(consumo_m3) AS c FROM f JOIN r ON r.account_id = f.account_id
      AND fecha_lectura >= fecha_reporte - INTERVAL 1440 HOUR AND fecha_lectura < fecha_reporte
      GROUP BY 1),
a AS (SELECT f.folio, count(*) AS n, sum(consumo_m3) AS c FROM f JOIN r ON r.account_id = f.account_id
      AND fecha_lectura >= fecha_cierre AND fecha_lectura < fecha_cierre + INTERVAL 1440 HOUR
      GROUP BY 1)
SELECT f.folio, f.account_id, coalesce(b.n, 0)::BIGINT AS lecturas_antes, b.c AS consumo_antes,
       coalesce(a.n, 0)::BIGINT AS lecturas_despues, a.c AS consumo_despues, a.c - b.c AS cambio
FROM f LEFT JOIN b USING (folio) LEFT JOIN a USING (folio)
"""


def sector_inspection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hydraulic sectors in order of water lost, with their running share of all losses and
    their open leak reports."""
    inp = Inputs(spark, data_dir)
    losses = wt.sector_losses(
        inp.table("meter_readings", "reading_id", "account_id", "consumo_m3"),
        inp.table("sector_inflows"), inp.table("accounts", "account_id", "sector_id"),
        inp.table("fault_reports", "account_id", "tipo", "estatus"))
    return wt.inspection_plan(materialize(inp, in_ranges(losses, wt.by_loss()), "sector_losses"))


SECTOR_INSPECTION_PLAN_SQL = f"""
WITH u AS ({UNACCOUNTED_WATER_BY_SECTOR_SQL}),
l AS (SELECT a.sector_id, count(*) AS n FROM fault_reports f JOIN accounts a USING (account_id)
      WHERE f.tipo = 'fuga' AND f.estatus IN ('Abierto', 'En atencion') GROUP BY 1),
o AS (SELECT sector_id, no_contabilizada,
             sum(no_contabilizada) OVER (ORDER BY no_contabilizada DESC, sector_id
                                         ROWS UNBOUNDED PRECEDING) AS acumulado,
             (row_number() OVER (ORDER BY no_contabilizada DESC, sector_id))::INTEGER AS posicion
      FROM u WHERE no_contabilizada > 0)
SELECT posicion, sector_id, no_contabilizada, acumulado,
       100 * acumulado / (SELECT sum(no_contabilizada) FROM o) AS pct_acumulado,
       coalesce(l.n, 0)::BIGINT AS fugas_abiertas
FROM o LEFT JOIN l USING (sector_id)
"""


def neighbourhood_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, people, consumption, fault reports and open leaks per neighbourhood, for a map."""
    inp = Inputs(spark, data_dir)
    return lk.neighbourhoods(
        inp.resolver, inp.table("accounts", "account_id", "alcaldia", "colonia", "habitantes"),
        inp.table("meter_readings", "reading_id", "account_id", "consumo_m3"),
        inp.table("fault_reports", "alcaldia", "colonia", "tipo", "estatus"))


NEIGHBOURHOOD_MAP_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, account_id, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
t AS (SELECT account_id, sum(consumo_m3) AS total FROM r GROUP BY 1),
e AS (SELECT a.alcaldia, a.colonia, 1 AS cuentas, a.habitantes, t.total, 0 AS reportes, 0 AS fugas
      FROM accounts a LEFT JOIN t USING (account_id)
      UNION ALL
      SELECT alcaldia, colonia, 0, 0, 0, 1,
             (tipo = 'fuga' AND estatus IN ('Abierto', 'En atencion'))::INTEGER FROM fault_reports)
SELECT z.zona AS alcaldia, {norm_sql('e.colonia')} AS colonia, sum(cuentas)::BIGINT AS cuentas,
       coalesce(sum(habitantes), 0)::BIGINT AS habitantes, coalesce(sum(total), 0)::DOUBLE AS consumo_total,
       sum(reportes)::BIGINT AS total_reportes, coalesce(sum(fugas), 0)::BIGINT AS fugas_abiertas
FROM e JOIN zone_lookup z ON {norm_sql('e.alcaldia')} = z.spelling
WHERE {norm_sql('e.colonia')} != '' GROUP BY 1, 2
"""


def silent_meters(spark: SparkSession, data_dir: str, dias: int = 120,
                  corte: str | None = None) -> DataFrame:
    """Accounts without a reading in the last ``dias`` days before ``corte`` (default: the latest
    reading of all), with the month their readings stopped."""
    inp = Inputs(spark, data_dir)
    return lk.silent_meters([inp.table("meter_readings", "account_id", "fecha_lectura"),
                             inp.table("readings_archive", "account_id", "fecha_lectura")], dias, corte)


SILENT_METERS_SQL = """
WITH r AS (SELECT account_id, fecha_lectura FROM meter_readings
           UNION ALL SELECT account_id, fecha_lectura FROM readings_archive),
c AS (SELECT max(fecha_lectura) AS corte FROM r),
u AS (SELECT account_id, max(fecha_lectura) AS ultima_lectura FROM r GROUP BY 1)
SELECT account_id, ultima_lectura, date_trunc('month', ultima_lectura)::DATE AS mes_fin,
       floor(date_diff('microsecond', ultima_lectura, corte) / 86400000000)::INTEGER AS dias_sin_lectura
FROM u, c WHERE ultima_lectura < corte - INTERVAL 2880 HOUR
"""


def balance_with_filled_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly water balance per sector with the supply of days without telemetry estimated.

    Writes the daily supply, estimated days marked, as a new version of ``daily_supply``.
    """
    inp = Inputs(spark, data_dir)
    supply = materialize(inp, wt.daily_supply(inp.table("sector_inflows")), "daily_supply")
    return wt.balance_with_estimates(supply, inp.table("meter_readings", *_READING_TIMES),
                                     inp.table("accounts", "account_id", "sector_id"))


# Finds the nearest known days of every missing day directly.
BALANCE_WITH_FILLED_TELEMETRY_SQL = """
WITH k AS (SELECT sector_id, fecha, sum(volumen_m3) AS v FROM (SELECT DISTINCT * FROM sector_inflows)
           WHERE volumen_m3 IS NOT NULL AND year(fecha) = 2019 AND sector_id IS NOT NULL GROUP BY 1, 2),
d AS (SELECT sector_id, unnest(generate_series(DATE '2019-01-01', DATE '2019-12-31', INTERVAL 1 DAY))::DATE
             AS dia FROM (SELECT DISTINCT sector_id FROM k)),
n AS (SELECT d.sector_id, d.dia, max(k.fecha) FILTER (k.fecha <= d.dia) AS a,
             min(k.fecha) FILTER (k.fecha >= d.dia) AS b
      FROM d JOIN k USING (sector_id) GROUP BY 1, 2),
s AS (SELECT n.sector_id, date_trunc('month', n.dia)::DATE AS mes, a IS DISTINCT FROM b AS est,
             CASE WHEN a IS NULL THEN y.v WHEN b IS NULL OR a = b THEN x.v
                  ELSE x.v + (y.v - x.v) * (dia - a) / (b - a) END AS v
      FROM n LEFT JOIN k x ON x.sector_id = n.sector_id AND x.fecha = n.a
             LEFT JOIN k y ON y.sector_id = n.sector_id AND y.fecha = n.b),
m AS (SELECT sector_id, mes, sum(v) AS suministro, coalesce(sum(v) FILTER (est), 0) AS estimado,
             count(*) FILTER (est) AS dias FROM s GROUP BY 1, 2),
r AS (SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
f AS (SELECT sector_id, date_trunc('month', fecha_lectura)::DATE AS mes, sum(consumo_m3) AS facturado
      FROM r JOIN accounts USING (account_id) GROUP BY 1, 2)
SELECT m.sector_id, m.mes, suministro, estimado, dias::INTEGER AS dias_estimados,
       coalesce(facturado, 0) AS facturado, suministro - coalesce(facturado, 0) AS no_contabilizada,
       CASE WHEN suministro != 0 THEN 100 * (suministro - coalesce(facturado, 0)) / suministro END
       AS pct_no_contabilizada
FROM m LEFT JOIN f ON f.sector_id = m.sector_id AND f.mes = m.mes
"""
