"""Use over time: when an account's use rose for good, and what boroughs will need next year.

An account can have very many readings, so nothing here orders all of those in one task: they
are cut into ``SPAN`` blocks, and one row for each block carries what the next one needs. The
readings of every other account are moved to one task once and stay there.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidrored.functions.time import wall_micros
from hidrored.operators.readings import valid_readings
from hidrored.operators.stats import LARGE_GROUP, large_groups
from hidrored.operators.zones import ZoneResolver

DAY = 24 * 3600 * 1_000_000  # microseconds
SPAN = 30 * DAY


def _block() -> Column:
    return F.floor(wall_micros("fecha_lectura") / SPAN)


def daily_use(readings: Sequence[DataFrame], large: int = LARGE_GROUP) -> DataFrame:
    """Mean daily use up to each reading: account_id, fecha_lectura, uso.

    Readings of an account at the same time are one. A reading without consumption still ends
    the period of the next one; it has no use itself, nor has an account's first reading.
    ``readings`` are tables whose reading_ids are independent. Only accounts of more than
    ``large`` rows are cut into blocks; all others are brought together once.
    """
    rows = reduce(DataFrame.unionByName, [
        r.select(F.lit(number).alias("tabla"), "reading_id", "account_id", "fecha_lectura", "consumo_m3")
        for number, r in enumerate(readings)]).where("account_id IS NOT NULL AND fecha_lectura IS NOT NULL")
    big = F.broadcast(large_groups(rows, ["account_id"], large).select("account_id"))
    at_once = lambda r: (r.distinct().groupBy("account_id", "fecha_lectura")
                         .agg(F.sum("consumo_m3").alias("consumo")))

    small = at_once(rows.join(big, "account_id", "left_anti").repartition("account_id"))
    whole = Window.partitionBy("account_id").orderBy("fecha_lectura")
    small = small.withColumn("previa", F.lag("fecha_lectura").over(whole))

    times = at_once(rows.join(big, "account_id", "left_semi")).withColumn("bloque", _block())
    blocks = Window.partitionBy("account_id").orderBy("bloque")
    carried = (times.groupBy("account_id", "bloque").agg(F.max("fecha_lectura").alias("fin"))
               .select("account_id", "bloque", F.lag("fin").over(blocks).alias("antes")))
    here = Window.partitionBy("account_id", "bloque").orderBy("fecha_lectura")
    previous = F.coalesce(F.lag("fecha_lectura").over(here), F.col("antes"))
    cut = times.join(carried, ["account_id", "bloque"]).withColumn("previa", previous)

    days = (wall_micros("fecha_lectura") - wall_micros("previa")) / DAY
    return (small.unionByName(cut.select(*small.columns))
            .where("consumo IS NOT NULL AND previa IS NOT NULL")
            .select("account_id", "fecha_lectura", (F.col("consumo") / days).alias("uso")))


def raised_since(use: DataFrame, usual: DataFrame, factor: float = 1.5,
                 large: int = LARGE_GROUP) -> DataFrame:
    """Reading from which on an account's use is above ``factor`` times its usual one most often.

    A reading is high or not; its ``saldo`` is the number of high minus other readings from it
    to the last. Returns account_id, uso_anterior, and saldo and time (``desde``) of the reading
    with the greatest saldo, the latest among equals. Only accounts of more than ``large`` rows
    are cut into blocks. ``use`` is read several times, so it should be a stored table.
    """
    big = F.broadcast(large_groups(use, ["account_id"], large).select("account_id"))
    high = F.col("uso") > factor * F.col("uso_anterior")
    marked = lambda rows: (rows.join(usual.where(F.col("uso_anterior") > 0), "account_id")
                           .withColumn("signo", F.when(high, 1).otherwise(-1)))
    greatest = lambda rows: (rows.groupBy("account_id", "uso_anterior")
                             .agg(F.max(F.struct("saldo", "fecha_lectura")).alias("inicio")))
    upto = lambda *keys: (Window.partitionBy(*keys).orderBy(F.desc("fecha_lectura"))
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    small = marked(use.join(big, "account_id", "left_anti")).withColumn(
        "saldo", F.sum("signo").over(upto("account_id")))

    blocks = marked(use.join(big, "account_id", "left_semi")).withColumn("bloque", _block())
    later = (Window.partitionBy("account_id").orderBy(F.desc("bloque"))
             .rowsBetween(Window.unboundedPreceding, -1))
    carried = (blocks.groupBy("account_id", "bloque").agg(F.sum("signo").alias("suma"))
               .select("account_id", "bloque",
                       F.coalesce(F.sum("suma").over(later), F.lit(0)).alias("despues")))
    cut = blocks.join(carried, ["account_id", "bloque"]).withColumn(
        "saldo", F.col("despues") + F.sum("signo").over(upto("account_id", "bloque")))
    return greatest(small).unionByName(greatest(cut)).select(
        "account_id", F.col("inicio.fecha_lectura").alias("desde"), "inicio.saldo", "uso_anterior")


def monthly_readings(readings: Sequence[DataFrame]) -> DataFrame:
    """Counted readings with their month: account_id, alcaldia (raw), mes, consumo_m3."""
    return reduce(DataFrame.unionByName, [
        valid_readings(r, ["account_id", "alcaldia", "fecha_lectura"]) for r in readings]).select(
        "account_id", "alcaldia", F.trunc(F.col("fecha_lectura").cast("date"), "month").alias("mes"),
        "consumo_m3")


def monthly_demand(resolver: ZoneResolver, months: DataFrame, medians: DataFrame,
                   glitch: float = 50.0) -> DataFrame:
    """(alcaldia, mes, consumo) per known borough, without readings far beyond their account's.

    Left out are readings of more than ``glitch`` times the account's median, if that is above 0.
    """
    usual = F.col("mediana")
    kept = months.join(medians, "account_id").where(
        (usual <= 0) | (F.abs("consumo_m3") <= glitch * usual))
    by_raw = kept.groupBy("alcaldia", "mes").agg(F.sum("consumo_m3").alias("consumo"),
                                                 F.count("*").alias("n"))
    return (resolver.known_groups(by_raw, "alcaldia", "zona", "n")
            .groupBy(F.col("zona").alias("alcaldia"), "mes").agg(F.sum("consumo").alias("consumo")))


def seasonal_forecast(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, float]:
    """Forecast for the months of a third year, and the mean absolute error in the second.

    Exponential smoothing of a level and of a season for each month: both start from the first
    year and learn from every error of the second. Of nine rates for the level, the one with
    the least squared errors holds.
    """
    best = None
    for rate in np.arange(1, 10) / 10:
        level, season, errors = first.mean(), first - first.mean(), np.zeros(len(second))
        for month, actual in enumerate(second):
            error = actual - level - season[month]
            level += rate * error
            season[month] += 0.1 * error
            errors[month] = error
        if best is None or (errors ** 2).sum() < best[0]:
            best = (errors ** 2).sum(), np.maximum(level + season, 0), np.abs(errors).mean()
    return best[1], float(best[2])


def demand_forecast(demand: DataFrame, boroughs: DataFrame, year: int) -> DataFrame:
    """Forecast for every borough and month of ``year`` from the two years before.

    Works on at most 24 monthly totals of each borough; months without one are 0. error_medio is
    the method's mean error last year, error_anual that of repeating the year before.
    """
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        totals = np.zeros(24)
        known = rows.dropna(subset=["lugar"])
        totals[known["lugar"].astype(int)] = known["consumo"]
        forecast, error = seasonal_forecast(totals[:12], totals[12:])
        return pd.DataFrame({
            "alcaldia": key[0], "mes": [pd.Timestamp(year, m, 1).date() for m in range(1, 13)],
            "pronostico": forecast, "error_medio": error,
            "error_anual": np.abs(totals[12:] - totals[:12]).mean()})

    place = 12 * (F.year("mes") - (year - 2)) + F.month("mes") - 1
    months = demand.select("alcaldia", place.alias("lugar"), "consumo").where("lugar BETWEEN 0 AND 23")
    return boroughs.select("alcaldia").join(months, "alcaldia", "left").groupBy("alcaldia").applyInPandas(
        run, "alcaldia string, mes date, pronostico double, error_medio double, error_anual double")
