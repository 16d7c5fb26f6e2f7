"""Water balance: supplied versus billed volume, reservoir levels, telemetry gaps.

Unaccounted-for water is the supplied volume minus the billed (metered)
volume. Every figure here is computed from the feeds; no constant share is
ever assumed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hidrored.operators.readings import consumption_by_account, valid_readings
from hidrored.operators.reports import OPEN_LEAK, reports_by_account
from hidrored.operators.stats import attach_one_row, with_running_total
from hidrored.operators.zones import ZoneResolver


def distinct_inflows(inflows: DataFrame) -> DataFrame:
    """Inflow rows repeated in all columns counted once; null volumes dropped."""
    return inflows.dropDuplicates().where(F.col("volumen_m3").isNotNull())


def _month(c: str):
    return F.trunc(F.col(c).cast("date"), "month")


def _pct(num: str, den: str):
    return F.try_divide(F.col(num) * F.lit(100.0), F.col(den))


def network_efficiency(readings: DataFrame, inflows: DataFrame) -> DataFrame:
    """Two rows (facturada, no contabilizada) with volume and share of supply."""
    billed = valid_readings(readings, ["consumo_m3"]).agg(F.sum("consumo_m3").alias("facturada"))
    supplied = distinct_inflows(inflows).agg(F.sum("volumen_m3").alias("suministrada"))
    both = attach_one_row(billed, supplied).select(
        F.coalesce("facturada", F.lit(0.0)).alias("facturada"),
        F.coalesce("suministrada", F.lit(0.0)).alias("suministrada"))
    rows = both.select(F.explode(F.array(
        F.struct(F.lit("facturada").alias("categoria"), F.col("facturada").alias("volumen_m3"),
                 F.col("suministrada").alias("s")),
        F.struct(F.lit("no contabilizada").alias("categoria"),
                 (F.col("suministrada") - F.col("facturada")).alias("volumen_m3"),
                 F.col("suministrada").alias("s")),
    )).alias("r")).select("r.*")
    return rows.select("categoria", "volumen_m3", _pct("volumen_m3", "s").alias("porcentaje"))


def unaccounted_by_sector(readings: DataFrame, inflows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Supplied, billed and unaccounted volume per hydraulic sector.

    Readings are summed per account first, then joined one-to-one with the
    account's sector; readings of unknown accounts drop out in that join.
    """
    billed = (consumption_by_account(readings)
              .join(accounts.select("account_id", "sector_id"), "account_id")
              .groupBy("sector_id").agg(F.sum("consumo_total").alias("facturado")))
    supplied = (distinct_inflows(inflows).groupBy("sector_id")
                .agg(F.sum("volumen_m3").alias("suministro")))
    sectors = (inflows.select("sector_id").unionByName(accounts.select("sector_id"))
               .where(F.col("sector_id").isNotNull()).distinct())
    out = (sectors.join(supplied, "sector_id", "left").join(billed, "sector_id", "left")
                  .select("sector_id",
                          F.coalesce("suministro", F.lit(0.0)).alias("suministro"),
                          F.coalesce("facturado", F.lit(0.0)).alias("facturado")))
    return (out.withColumn("no_contabilizada", F.col("suministro") - F.col("facturado"))
               .withColumn("pct_no_contabilizada", _pct("no_contabilizada", "suministro")))


def unaccounted_by_zone_month(resolver: ZoneResolver, readings: DataFrame,
                              inflows: DataFrame) -> DataFrame:
    """Supplied, billed and unaccounted volume per borough and calendar month."""
    return unaccounted_by_zone_period(resolver, readings, inflows, "mes", _month)


def unaccounted_by_zone_day(resolver: ZoneResolver, readings: DataFrame,
                            inflows: DataFrame) -> DataFrame:
    """Supplied, billed and unaccounted volume per borough and day."""
    return unaccounted_by_zone_period(resolver, readings, inflows, "dia",
                                      lambda c: F.col(c).cast("date"))


def unaccounted_by_zone_period(resolver: ZoneResolver, readings: DataFrame, inflows: DataFrame,
                               period: str, to_period) -> DataFrame:
    """Water balance per borough and period (``to_period`` maps a date column to it).

    Billing is aggregated by raw zone text and period first and resolved per
    distinct spelling; supply is aggregated by its stored borough key; the
    two meet in a full outer join on (borough, period), absent sides as 0.
    """
    billed_raw = (valid_readings(readings, ["alcaldia", "fecha_lectura"])
                  .groupBy("alcaldia", to_period("fecha_lectura").alias(period))
                  .agg(F.sum("consumo_m3").alias("facturado"), F.count(F.lit(1)).alias("n")))
    billed = (resolver.known_groups(billed_raw, "alcaldia", "zona", "n")
              .groupBy(F.col("zona").alias("alcaldia"), period)
              .agg(F.sum("facturado").alias("facturado")))
    supplied = (distinct_inflows(inflows)
                .groupBy("alcaldia", to_period("fecha").alias(period))
                .agg(F.sum("volumen_m3").alias("suministro")))
    out = (supplied.join(billed, ["alcaldia", period], "full")
                   .select("alcaldia", period,
                           F.coalesce("suministro", F.lit(0.0)).alias("suministro"),
                           F.coalesce("facturado", F.lit(0.0)).alias("facturado")))
    return (out.withColumn("no_contabilizada", F.col("suministro") - F.col("facturado"))
               .withColumn("pct", _pct("no_contabilizada", "suministro")))


def sector_losses(readings: DataFrame, inflows: DataFrame, accounts: DataFrame,
                  reports: DataFrame) -> DataFrame:
    """Sectors that lose water: sector_id, no_contabilizada and fugas_abiertas.

    Open leaks are counted per account first, then placed by the account's sector.
    """
    lost = (unaccounted_by_sector(readings, inflows, accounts)
            .where(F.col("no_contabilizada") > 0).select("sector_id", "no_contabilizada"))
    leaks = (reports_by_account(reports.where(OPEN_LEAK))
             .join(accounts.select("account_id", "sector_id"), "account_id")
             .groupBy("sector_id").agg(F.sum("total_reportes").alias("fugas_abiertas")))
    return (lost.join(leaks, "sector_id", "left")
            .withColumn("fugas_abiertas", F.coalesce("fugas_abiertas", F.lit(0)).cast("long")))


def by_loss() -> list[Column]:
    """Order of inspection: most water lost first."""
    return [F.desc("no_contabilizada"), F.asc("sector_id")]


def inspection_plan(losses: DataFrame) -> DataFrame:
    """Sectors in order of inspection with their running share of all losses.

    ``losses`` is :func:`sector_losses`, stored in ranges of that order.
    """
    ranked = with_running_total(losses, by_loss(), "no_contabilizada")
    # The last running total, so that the last share is exactly 100.
    whole = ranked.agg(F.max("acumulado").alias("todo"))
    return attach_one_row(ranked, whole).select(
        "posicion", "sector_id", "no_contabilizada", "acumulado",
        (100.0 * (F.col("acumulado") / F.col("todo"))).alias("pct_acumulado"), "fugas_abiertas")


def daily_supply(inflows: DataFrame, year: int = 2019) -> DataFrame:
    """Supply of every sector on every day of ``year``, missing days estimated.

    A day without any volume lies on the straight line between the nearest known days before
    and after it, or equals the nearest one when a side has none. Sectors without a known day
    in the year are left out. Columns: sector_id, fecha, volumen, estimado.
    """
    first, last = date(year, 1, 1), date(year, 12, 31)
    known = (distinct_inflows(inflows)
             .where(F.col("sector_id").isNotNull() & F.col("fecha").between(F.lit(first), F.lit(last)))
             .groupBy("sector_id", "fecha").agg(F.sum("volumen_m3").alias("volumen")))
    by_day = Window.partitionBy("sector_id").orderBy("fecha")
    start, end = F.lag("fecha").over(by_day), F.lead("fecha").over(by_day)
    # Every known day brings the missing days up to the next one; the first and last known days
    # also those at the edges of the year.
    spans = known.select("sector_id", "fecha", "volumen", F.lead("volumen").over(by_day).alias("otro"),
                         end.alias("siguiente"),
                         F.when(start.isNull(), F.lit(first)).otherwise(F.col("fecha")).alias("desde"),
                         F.coalesce(F.date_sub(end, 1), F.lit(last)).alias("hasta"))
    share = F.datediff("dia", "fecha") / F.datediff("siguiente", "fecha")
    line = F.col("volumen") + (F.col("otro") - F.col("volumen")) * share
    return (spans.withColumn("dia", F.explode(F.sequence("desde", "hasta")))
            .select("sector_id", F.col("dia").alias("fecha"),
                    F.when(F.col("dia") > F.col("fecha"), F.coalesce(line, F.col("volumen")))
                    .otherwise(F.col("volumen")).alias("volumen"),
                    (F.col("dia") != F.col("fecha")).alias("estimado")))


def balance_with_estimates(supply: DataFrame, readings: DataFrame, accounts: DataFrame,
                           year: int = 2019) -> DataFrame:
    """Water balance per sector and month of ``year`` from :func:`daily_supply`.

    Readings are summed per account and month before they meet the account's sector.
    """
    supplied = supply.groupBy("sector_id", _month("fecha").alias("mes")).agg(
        F.sum("volumen").alias("suministro"),
        F.coalesce(F.sum(F.when(F.col("estimado"), F.col("volumen"))), F.lit(0.0)).alias("estimado"),
        F.count_if("estimado").cast("int").alias("dias_estimados"))
    billed = (valid_readings(readings.where(F.year("fecha_lectura") == year),
                             ["account_id", "fecha_lectura"])
              .groupBy("account_id", _month("fecha_lectura").alias("mes"))
              .agg(F.sum("consumo_m3").alias("consumo"))
              .join(accounts.select("account_id", "sector_id"), "account_id")
              .groupBy("sector_id", "mes").agg(F.sum("consumo").alias("facturado")))
    return (supplied.join(billed, ["sector_id", "mes"], "left")
            .withColumn("facturado", F.coalesce("facturado", F.lit(0.0)))
            .withColumn("no_contabilizada", F.col("suministro") - F.col("facturado"))
            .withColumn("pct_no_contabilizada", _pct("no_contabilizada", "suministro")))


def level_trend(levels: DataFrame) -> DataFrame:
    """Yearly mean reservoir level over kept readings, with the lowest year(s) marked.

    Repeated rows count once; null levels and values outside [0, 100]
    (sensor glitches) are ignored.
    """
    kept = (levels.dropDuplicates()
                  .where(F.col("nivel_pct").isNotNull() & F.col("nivel_pct").between(0.0, 100.0)))
    yearly = (kept.groupBy(F.year("fecha").alias("anio"))
                  .agg(F.avg("nivel_pct").alias("nivel_promedio"),
                       F.count(F.lit(1)).alias("lecturas")))
    lowest = F.min("nivel_promedio").over(Window.partitionBy(F.lit(0)))  # one row for each year
    return yearly.select("anio", "nivel_promedio", "lecturas",
                         (F.col("nivel_promedio") == lowest).alias("es_minimo"))


def inflow_gaps(inflows: DataFrame, year: int = 2019) -> DataFrame:
    """Per sector: days of ``year`` without any non-null volume, and the first such day.

    Uses the covered days only (at most 366 per sector): the first gap is the
    first of January when it is not covered, else the day after the first
    covered day whose successor is not covered.
    """
    start, end = date(year, 1, 1), date(year, 12, 31)
    days_in_year = (end - start).days + 1
    sectors = inflows.select("sector_id").where(F.col("sector_id").isNotNull()).distinct()
    covered = (inflows.where(F.col("volumen_m3").isNotNull()
                             & F.col("fecha").between(F.lit(start), F.lit(end)))
                      .select("sector_id", "fecha").distinct())
    w = Window.partitionBy("sector_id").orderBy("fecha")
    nxt = covered.withColumn("siguiente", F.lead("fecha").over(w))
    gap_after = F.when(
        (F.col("fecha") < F.lit(end))
        & (F.col("siguiente").isNull() | (F.col("siguiente") != F.date_add("fecha", 1))),
        F.date_add("fecha", 1))
    per_sector = nxt.groupBy("sector_id").agg(
        F.count(F.lit(1)).alias("cubiertos"),
        F.min("fecha").alias("primero"),
        F.min(gap_after).alias("hueco"))
    out = sectors.join(per_sector, "sector_id", "left")
    first_gap = (F.when(F.col("primero").isNull() | (F.col("primero") > F.lit(start)), F.lit(start))
                  .otherwise(F.col("hueco")))
    return out.select(
        "sector_id",
        (F.lit(days_in_year) - F.coalesce("cubiertos", F.lit(0))).cast("int").alias("dias_sin_dato"),
        first_gap.alias("primer_hueco"))


def burst_days(inflows: DataFrame, days: int = 28, least_days: int = 14,
               factor: float = 1.5) -> DataFrame:
    """Days on which a sector takes in more than ``factor`` times its median of the days before.

    The median covers the ``days`` calendar days before, of which ``least_days`` must have a
    volume. ``racha`` counts the consecutive burst days up to this one. The windows run over
    daily totals, one row per sector and day.
    """
    daily = (distinct_inflows(inflows).where(F.col("sector_id").isNotNull()
                                             & F.col("fecha").isNotNull())
             .groupBy("sector_id", "fecha").agg(F.sum("volumen_m3").alias("volumen"))
             .withColumn("dia", F.unix_date("fecha")))
    by_day = Window.partitionBy("sector_id").orderBy("dia")
    before = by_day.rangeBetween(-days, -1)
    bursts = (daily.withColumn("mediana", F.percentile("volumen", F.lit(0.5)).over(before))
              .withColumn("con_dato", F.count("volumen").over(before))
              .where((F.col("con_dato") >= least_days)
                     & (F.col("volumen") > F.lit(factor) * F.col("mediana"))))
    # Day minus rank is the same for all days of one unbroken run.
    runs = bursts.withColumn("serie", F.col("dia") - F.row_number().over(by_day))
    in_run = Window.partitionBy("sector_id", "serie").orderBy("dia")
    return runs.select("sector_id", "fecha", "volumen", "mediana",
                       (F.col("volumen") - F.col("mediana")).alias("exceso"),
                       F.row_number().over(in_run).cast("int").alias("racha"))
