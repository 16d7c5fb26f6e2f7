"""What readings and reports tell about leaks: use before and after a repair, use unlike that of
comparable accounts, silent meters, and the figures of each neighbourhood."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hidrored.functions.text import normalize_text
from hidrored.functions.time import wall_micros
from hidrored.operators.readings import consumption_by_account, valid_readings
from hidrored.operators.reports import OPEN_LEAK
from hidrored.operators.stats import attach_one_row
from hidrored.operators.zones import ZoneResolver

DAY = 24 * 3600 * 1_000_000  # microseconds

PEERS = ["alcaldia", "tarifa"]


def consumption_per_person(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """(account_id, alcaldia, tarifa, consumo_per_capita) of accounts with a reading and people."""
    people = accounts.where(F.col("habitantes") > 0).select("account_id", *PEERS, "habitantes")
    return (consumption_by_account(readings).join(people, "account_id")
            .select("account_id", *PEERS,
                    (F.col("consumo_total") / F.col("habitantes")).alias("consumo_per_capita")))


def distance_to_peers(per_person: DataFrame, medians: DataFrame) -> DataFrame:
    """``per_person`` with the median of its peers and the absolute difference from it."""
    return per_person.join(medians, PEERS).withColumn(
        "distancia", F.abs(F.col("consumo_per_capita") - F.col("mediana")))


def peer_outliers(distances: DataFrame, spread: DataFrame, threshold: float) -> DataFrame:
    """Accounts more than ``threshold`` median deviations (``dispersion``) from their peers."""
    times = (F.col("consumo_per_capita") - F.col("mediana")) / F.col("dispersion")
    return (distances.join(spread.where(F.col("dispersion") > 0), PEERS)
            .withColumn("veces", times).where(F.abs("veces") > threshold)
            .select("account_id", *PEERS, "consumo_per_capita", "mediana", "dispersion", "veces"))


def repair_effect(reports: DataFrame, readings: Sequence[DataFrame], days: int = 60) -> DataFrame:
    """Use of an account in the ``days`` before a leak was reported and after it was closed.

    ``readings`` are tables whose reading_ids are independent, the current one first; leaks
    closed less than ``days`` before its latest reading are left out. Repeated reports of one
    leak keep their own rows.

    A period starts and ends at the same time of day. It is put together from its whole days,
    summed over one row for each account and day, and from the rest of its first and last day,
    summed along the readings of that account and day. So no report meets single readings
    of its whole period, and an account with very many readings is split by day.
    """
    counted = reduce(DataFrame.unionByName, [
        valid_readings(r, ["account_id", "fecha_lectura"]) for r in readings])
    latest = readings[0].agg(F.max("fecha_lectura").alias("ultima"))
    span = F.expr(f"INTERVAL {24 * days} HOURS")
    leaks = attach_one_row(reports.where("tipo = 'fuga' AND account_id IS NOT NULL"
                                         " AND fecha_cierre IS NOT NULL"), latest)
    leaks = leaks.where(~F.coalesce(F.col("fecha_cierre") + span > F.col("ultima"), F.lit(False)))
    starts = leaks.select("folio", "account_id", F.inline(F.array(
        F.struct(F.lit("antes").alias("periodo"),
                 (wall_micros("fecha_reporte") - days * DAY).alias("t")),
        F.struct(F.lit("despues").alias("periodo"), wall_micros("fecha_cierre").alias("t")))))
    starts = starts.withColumn("dia", F.floor(F.col("t") / DAY))
    read = (counted.join(starts.select("account_id").distinct(), "account_id", "left_semi")
            .select("account_id", "consumo_m3", wall_micros("fecha_lectura").alias("t"))
            .withColumn("dia", F.floor(F.col("t") / DAY)))

    sums = [F.sum("consumo").alias("consumo"), F.sum("lecturas").alias("lecturas")]
    daily = read.groupBy("account_id", "dia").agg(F.sum("consumo_m3").alias("consumo"),
                                                  F.count("*").alias("lecturas"))
    asked = starts.select("account_id", "dia", F.lit(None).cast("double").alias("consumo"),
                          F.lit(0).cast("long").alias("lecturas")).distinct()
    following = Window.partitionBy("account_id").orderBy("dia").rangeBetween(1, days - 1)
    whole = (daily.unionByName(asked).groupBy("account_id", "dia").agg(*sums)
             .select("account_id", "dia", F.sum("consumo").over(following).alias("consumo"),
                     F.sum("lecturas").over(following).alias("lecturas")))
    whole = starts.join(whole, ["account_id", "dia"]).select(
        "folio", "account_id", "periodo", "consumo", "lecturas")

    edges = starts.select("folio", "account_id", "periodo", F.inline(F.array(
        F.struct("t", "dia", F.lit(False).alias("final")),
        F.struct((F.col("t") + days * DAY).alias("t"), (F.col("dia") + days).alias("dia"),
                 F.lit(True).alias("final")))))
    near = read.join(edges.select("account_id", "dia").distinct(), ["account_id", "dia"], "left_semi")
    events = near.unionByName(edges, allowMissingColumns=True)
    day = Window.partitionBy("account_id", "dia")
    before = day.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)
    since = day.orderBy(F.negative("t")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    either = lambda total: F.when(F.col("final"), total.over(before)).otherwise(total.over(since))
    partial = events.select("folio", "account_id", "periodo",
                            either(F.sum("consumo_m3")).alias("consumo"),
                            either(F.count("consumo_m3")).alias("lecturas")).where("folio IS NOT NULL")

    of = lambda period, column: F.sum(F.when(F.col("periodo") == period, F.col(column)))
    count = lambda period: F.coalesce(of(period, "lecturas"), F.lit(0)).cast("long")
    return (whole.unionByName(partial).groupBy("folio", "account_id").agg(
        count("antes").alias("lecturas_antes"), of("antes", "consumo").alias("consumo_antes"),
        count("despues").alias("lecturas_despues"), of("despues", "consumo").alias("consumo_despues"))
        .withColumn("cambio", F.col("consumo_despues") - F.col("consumo_antes")))


def silent_meters(readings: Sequence[DataFrame], days: int = 120, until: str | None = None
                  ) -> DataFrame:
    """Accounts whose latest reading is more than ``days`` before ``until``.

    ``until`` defaults to the latest reading of all; later readings are ignored. Every row
    counts, whatever its consumption.
    """
    times = reduce(DataFrame.unionByName, [r.select("account_id", "fecha_lectura") for r in readings])
    end = (times.agg(F.max("fecha_lectura").alias("corte")) if until is None else
           times.sparkSession.range(1).select(F.lit(until).cast("timestamp_ntz").alias("corte")))
    last = (attach_one_row(times, end).where(F.col("fecha_lectura") <= F.col("corte"))
            .groupBy("account_id", "corte").agg(F.max("fecha_lectura").alias("ultima_lectura")))
    silence = wall_micros("corte") - wall_micros("ultima_lectura")
    return last.where(silence > days * DAY).select(
        "account_id", "ultima_lectura",
        F.trunc(F.col("ultima_lectura").cast("date"), "month").alias("mes_fin"),
        F.floor(silence / DAY).cast("int").alias("dias_sin_lectura"))


def neighbourhoods(resolver: ZoneResolver, accounts: DataFrame, readings: DataFrame,
                   reports: DataFrame) -> DataFrame:
    """Accounts, people, consumption, reports and open leaks per borough and neighbourhood.

    Both tables are summed by their raw spellings first, so only distinct spellings are
    normalised, and meet in one more sum.
    """
    used = accounts.join(consumption_by_account(readings), "account_id", "left")
    names = ["cuentas", "habitantes", "consumo_total", "total_reportes", "fugas_abiertas"]
    by_account = used.groupBy("alcaldia", "colonia").agg(
        F.count("*").alias("cuentas"), F.sum("habitantes").alias("habitantes"),
        F.sum("consumo_total").alias("consumo_total"))
    by_report = reports.groupBy("alcaldia", "colonia").agg(
        F.count("*").alias("total_reportes"), F.count_if(F.expr(OPEN_LEAK)).alias("fugas_abiertas"))
    both = by_account.unionByName(by_report, allowMissingColumns=True)
    both = both.withColumn("n", F.coalesce("cuentas", "total_reportes"))
    placed = (resolver.known_groups(both, "alcaldia", "zona", "n")
              .select(F.col("zona").alias("alcaldia"), normalize_text("colonia").alias("colonia"), *names)
              .where("colonia != ''"))
    return placed.groupBy("alcaldia", "colonia").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).cast("double" if name == "consumo_total" else "long")
          .alias(name) for name in names))
