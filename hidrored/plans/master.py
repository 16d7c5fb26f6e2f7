"""Zone master: build it, write it, export it as CSV."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators import master as ms
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, materialize, norm_sql
from hidrored.sources import schemas
from hidrored.sources.store import write_version
from hidrored.sources.tables import CSV_OPTIONS, read_csv

log = logging.getLogger(__name__)

MASTER_TABLE = "master"


def zone_master(inp: Inputs) -> DataFrame:
    """The zone master over the raw tables of ``inp``.

    The unfilled master (one row per borough) is stored first, so the fill's
    means and rows read that table instead of aggregating the readings twice.
    """
    raw = ms.zone_master_unfilled(
        inp.resolver, inp.table("boroughs", "alcaldia", "superficie_km2"),
        inp.table("census", "alcaldia", "poblacion"),
        inp.table("meter_readings", "reading_id", "alcaldia", "consumo_m3"),
        inp.table("fault_reports", "alcaldia"))
    return ms.fill_master(materialize(inp, raw, "master_unfilled"))


def unknown_zone_rows(inp: Inputs) -> DataFrame:
    """(tabla, crudo, filas): raw zone texts of the feeds that resolve to no borough."""
    def unknown(name: str) -> DataFrame:
        counted = inp.table(name, "alcaldia").groupBy("alcaldia").agg(F.count(F.lit(1)).alias("filas"))
        keyed = inp.resolver.with_key(counted, "alcaldia", "zona")
        unknown_only = F.when(F.col("zona").isNull(), F.col("filas") > 0).otherwise(F.col("filas") < 0)
        return keyed.where(unknown_only).select(
            F.lit(name).alias("tabla"), F.col("alcaldia").alias("crudo"), "filas")
    return unknown("meter_readings").unionByName(unknown("fault_reports"))


def write_master(spark: SparkSession, inp: Inputs) -> DataFrame:
    """Write a new version of the zone master (it replaces the previous one as the
    current version) and return it read back.

    Raw zone texts that match no borough are written to
    ``master_unknown_zones`` so they can be added as aliases.
    """
    path = write_version(zone_master(inp), inp.store(MASTER_TABLE))
    write_version(unknown_zone_rows(inp), inp.store("master_unknown_zones"))
    return spark.read.schema(schemas.MASTER).parquet(path)


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone master: consumption, reports, population, area and ratios per borough, filled."""
    return write_master(spark, Inputs(spark, data_dir))


BUILD_MASTER_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
r AS (SELECT DISTINCT reading_id, alcaldia, consumo_m3 FROM meter_readings
      WHERE consumo_m3 IS NOT NULL),
cons AS (SELECT z.zona, sum(r.consumo_m3) AS consumo_total
         FROM r JOIN zone_lookup z ON {norm_sql('r.alcaldia')} = z.spelling GROUP BY 1),
reps AS (SELECT z.zona, count(*) AS total_reportes
         FROM fault_reports f JOIN zone_lookup z ON {norm_sql('f.alcaldia')} = z.spelling GROUP BY 1),
pop AS (SELECT z.zona, c.poblacion
        FROM census c JOIN zone_lookup z ON {norm_sql('c.alcaldia')} = z.spelling),
m AS (
    SELECT b.alcaldia, b.superficie_km2, p.poblacion, c.consumo_total, r.total_reportes,
           CASE WHEN p.poblacion = 0 THEN NULL ELSE c.consumo_total / p.poblacion END
               AS consumo_per_capita,
           CASE WHEN b.superficie_km2 = 0 THEN NULL ELSE p.poblacion / b.superficie_km2 END
               AS densidad_poblacional
    FROM boroughs b
    LEFT JOIN cons c ON c.zona = b.alcaldia
    LEFT JOIN reps r ON r.zona = b.alcaldia
    LEFT JOIN pop p ON p.zona = b.alcaldia
)
SELECT alcaldia,
       coalesce(superficie_km2, avg(superficie_km2) OVER ()) AS superficie_km2,
       coalesce(poblacion, floor(avg(poblacion) OVER ())::BIGINT) AS poblacion,
       coalesce(consumo_total, avg(consumo_total) OVER ()) AS consumo_total,
       coalesce(total_reportes, 0)::BIGINT AS total_reportes,
       coalesce(consumo_per_capita, avg(consumo_per_capita) OVER ()) AS consumo_per_capita,
       coalesce(densidad_poblacional, avg(densidad_poblacional) OVER ()) AS densidad_poblacional
FROM m
"""


def export_master_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone master as a header CSV folder and read it back.

    Each export is a new version under ``master_csv`` in the job store (the
    newest one is the current export); earlier files are never deleted. The
    read-back uses the master schema, so the returned rows equal the master.
    """
    inp = Inputs(spark, data_dir)
    out = write_version(zone_master(inp), inp.store("master_csv"), fmt="csv", **CSV_OPTIONS)
    return read_csv(spark, out, schemas.MASTER)


EXPORT_MASTER_CSV_SQL = BUILD_MASTER_SQL
