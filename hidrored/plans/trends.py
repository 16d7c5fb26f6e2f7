"""Jobs on use over time: slow leaks and the demand of the coming year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators import trends as tr
from hidrored.operators.stats import group_medians
from hidrored.plans.common import Inputs, materialize

#: The year that is looked at; the year before tells what is usual.
YEAR = 2019


def slow_leak_onset(spark: SparkSession, data_dir: str, minimo: int = 10) -> DataFrame:
    """Accounts whose daily use rose above last year's level and stayed there, with the time it
    began, as a sign of a slow leak.

    ``minimo`` is how many more high than other readings there must be from then on.
    """
    inp = Inputs(spark, data_dir)
    columns = ["reading_id", "account_id", "fecha_lectura", "consumo_m3"]
    use = materialize(inp, tr.daily_use([inp.table("meter_readings", *columns),
                                         inp.table("readings_archive", *columns)]), "daily_use")
    earlier = F.year("fecha_lectura") < YEAR
    usual = group_medians(use.where(earlier), ["account_id"], "uso", "uso_anterior")
    usual = materialize(inp, usual, "usual_use")
    onset = tr.raised_since(use.where(~earlier), usual).where(F.col("saldo") >= minimo)
    onset = materialize(inp, onset, "slow_leak_onset")
    since = use.where(~earlier).join(onset.select("account_id", "desde"), "account_id").where("fecha_lectura >= desde")
    return onset.join(group_medians(since, ["account_id"], "uso", "uso_posterior"), "account_id")


SLOW_LEAK_ONSET_SQL = """
WITH r AS (SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 0 AS tabla FROM meter_readings
           UNION ALL
           SELECT DISTINCT reading_id, account_id, fecha_lectura, consumo_m3, 1 FROM readings_archive),
t AS (SELECT account_id, fecha_lectura, sum(consumo_m3) AS c FROM r GROUP BY 1, 2),
p AS (SELECT *, lag(fecha_lectura) OVER (PARTITION BY account_id ORDER BY fecha_lectura) AS previa FROM t),
u AS (SELECT account_id, fecha_lectura,
             c / (date_diff('microsecond', previa, fecha_lectura) / 86400000000.0) AS uso
      FROM p WHERE c IS NOT NULL AND previa IS NOT NULL),
a AS (SELECT account_id, quantile_cont(uso, 0.5) AS uso_anterior FROM u
      WHERE fecha_lectura < TIMESTAMP '2019-01-01' GROUP BY 1 HAVING quantile_cont(uso, 0.5) > 0),
s AS (SELECT account_id, fecha_lectura, uso_anterior,
             sum(CASE WHEN uso > 1.5 * uso_anterior THEN 1 ELSE -1 END)
             OVER (PARTITION BY account_id ORDER BY fecha_lectura DESC ROWS UNBOUNDED PRECEDING) AS saldo
      FROM u JOIN a USING (account_id) WHERE fecha_lectura >= TIMESTAMP '2019-01-01'),
o AS (SELECT account_id, fecha_lectura AS desde, saldo, uso_anterior FROM s
      QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY saldo DESC, fecha_lectura DESC) = 1)
SELECT o.account_id, o.desde, o.saldo::BIGINT AS saldo, o.uso_anterior,
       quantile_cont(u.uso, 0.5) AS uso_posterior
FROM o JOIN u ON u.account_id = o.account_id AND u.fecha_lectura >= o.desde
WHERE o.saldo >= 10 GROUP BY ALL
"""


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected consumption per borough for each month of the coming year, with the error the
    same method made last year."""
    inp = Inputs(spark, data_dir)
    columns = ["reading_id", "account_id", "alcaldia", "fecha_lectura", "consumo_m3"]
    months = materialize(inp, tr.monthly_readings([inp.table("meter_readings", *columns),
                                                   inp.table("readings_archive", *columns)]),
                         "monthly_readings")
    medians = group_medians(months, ["account_id"], "consumo_m3", "mediana")
    demand = tr.monthly_demand(inp.resolver, months, medians)
    return tr.demand_forecast(demand, inp.table("boroughs", "alcaldia"), YEAR + 1)
