"""Jobs over borough reference data and zone spellings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hidrored.operators import zones
from hidrored.plans.common import ZONE_LOOKUP_CTE, Inputs, norm_sql
from hidrored.sources.store import write_version

log = logging.getLogger(__name__)


def load_zone_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """One reference row per borough: area, land use, and the matched census population.

    Fails when a borough key repeats or two census rows resolve to the same
    borough. Census spellings and alias targets that reach no borough are
    written to the ``zone_reference_unmatched`` table and logged.
    """
    inp = Inputs(spark, data_dir)
    ref, unmatched = zones.zone_reference(
        inp.resolver, inp.table("boroughs"), inp.table("census", "alcaldia", "poblacion"),
        inp.table("zone_aliases"))
    path = write_version(unmatched, inp.store("zone_reference_unmatched"))
    n = spark.read.parquet(path).count()
    if n:
        log.warning("%d census or alias spellings match no borough; see %s", n, path)
    return ref


LOAD_ZONE_REFERENCE_SQL = f"""
WITH {ZONE_LOOKUP_CTE},
demo AS (
    SELECT c.alcaldia AS census_alcaldia, z.zona, c.poblacion
    FROM census c LEFT JOIN zone_lookup z ON {norm_sql('c.alcaldia')} = z.spelling
)
SELECT b.alcaldia, b.superficie_km2, b.vocacion_principal, d.poblacion, d.census_alcaldia
FROM boroughs b LEFT JOIN demo d ON d.zona = b.alcaldia
"""


def normalize_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw zone text of readings and reports with its normalised form."""
    inp = Inputs(spark, data_dir)
    return zones.normalize_zone_names(inp.table("meter_readings", "alcaldia"),
                                      inp.table("fault_reports", "alcaldia"))


NORMALIZE_ZONE_NAMES_SQL = f"""
WITH raw AS (
    SELECT alcaldia AS crudo FROM meter_readings
    UNION ALL SELECT alcaldia FROM fault_reports
)
SELECT crudo, {norm_sql('crudo')} AS normalizada, count(*)::BIGINT AS filas
FROM raw WHERE crudo IS NOT NULL GROUP BY crudo
"""


def reconcile_zone_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every normalised spelling in readings, reports and census mapped to a borough key."""
    inp = Inputs(spark, data_dir)
    return zones.reconcile_zone_keys(inp.resolver, inp.table("meter_readings", "alcaldia"),
                                     inp.table("fault_reports", "alcaldia"),
                                     inp.table("census", "alcaldia"))


RECONCILE_ZONE_KEYS_SQL = f"""
WITH raw AS (
    SELECT alcaldia FROM meter_readings
    UNION ALL SELECT alcaldia FROM fault_reports
    UNION ALL SELECT alcaldia FROM census
),
sp AS (
    SELECT {norm_sql('alcaldia')} AS ortografia, count(*)::BIGINT AS filas
    FROM raw WHERE alcaldia IS NOT NULL GROUP BY 1
)
SELECT sp.ortografia, coalesce(b.alcaldia, a.alcaldia) AS alcaldia,
       CASE WHEN b.alcaldia IS NOT NULL THEN 'exacta'
            WHEN a.alcaldia IS NOT NULL THEN 'alias' END AS via,
       sp.filas
FROM sp LEFT JOIN boroughs b ON sp.ortografia = b.alcaldia
        LEFT JOIN zone_aliases a ON sp.ortografia = a.alias
"""


def clean_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population per census row with its spelling resolved to the borough key."""
    inp = Inputs(spark, data_dir)
    return zones.clean_demographics(inp.resolver, inp.table("census", "alcaldia", "poblacion"))


CLEAN_DEMOGRAPHICS_SQL = f"""
WITH {ZONE_LOOKUP_CTE}
SELECT c.alcaldia AS census_alcaldia, z.zona AS alcaldia, c.poblacion
FROM census c LEFT JOIN zone_lookup z ON {norm_sql('c.alcaldia')} = z.spelling
"""
