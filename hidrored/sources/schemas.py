"""Declared schemas of the stored tables.

Every reader in this package applies one of these instead of trusting the
file's own metadata, so a drifting upstream writer fails loudly at the scan
instead of producing silently retyped columns downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Census counts and the rates derived from them (100 x count / base).
CENSUS_COUNTS = (
    "p_nacoe", "P_vivoe", "p_3ym_hli", "p_3ym_hli_nhe", "p_3ym_hli_he", "p_afromex",
    "p_12ym_solt", "p_12ym_casada", "p_12ym_sepa", "p_catolica", "p_crieva",
    "p_otrasrel", "p_sinrel",
)
CENSUS_RATES = (
    "t_nacoe", "t_vivoe", "t_3ym_hli", "t_3ym_hli_nhe", "t_3ym_hli_he", "t_afromex",
    "t_12ym_solt", "t_12ym_casada", "t_12ym_sepa", "t_catolica", "t_crieva",
    "t_otrasrel", "t_sinrel",
)

BOROUGHS = _schema(
    ("alcaldia", StringType()),
    ("superficie_km2", DoubleType()),
    ("vocacion_principal", StringType()),
)

CENSUS = _schema(
    ("alcaldia", StringType()),
    ("poblacion", LongType()),
    ("pob_3ymas", LongType()),
    ("p_12ymas", LongType()),
    *[(c, LongType()) for c in CENSUS_COUNTS],
    *[(c, DoubleType()) for c in CENSUS_RATES],
)

ZONE_ALIASES = _schema(("alias", StringType()), ("alcaldia", StringType()))

RESERVOIR_LEVELS = _schema(
    ("presa", StringType()), ("fecha", DateType()), ("nivel_pct", DoubleType())
)

ACCOUNTS = _schema(
    ("account_id", LongType()),
    ("alcaldia", StringType()),
    ("sector_id", LongType()),
    ("colonia", StringType()),
    ("tarifa", StringType()),
    ("habitantes", IntegerType()),
    ("diametro_mm", IntegerType()),
    ("fecha_alta", TimestampNTZType()),
    ("estatus", StringType()),
)

METER_READINGS = _schema(
    ("reading_id", LongType()),
    ("account_id", LongType()),
    ("alcaldia", StringType()),
    ("fecha_lectura", TimestampNTZType()),
    ("consumo_m3", DoubleType()),
    ("tipo_lectura", StringType()),
    ("fecha_carga", TimestampNTZType()),
)

FAULT_REPORTS = _schema(
    ("folio", LongType()),
    ("alcaldia", StringType()),
    ("colonia", StringType()),
    ("account_id", LongType()),
    ("fecha_reporte", TimestampNTZType()),
    ("tipo", StringType()),
    ("descripcion", StringType()),
    ("estatus", StringType()),
    ("fecha_cierre", TimestampNTZType()),
)

SECTOR_INFLOWS = _schema(
    ("sector_id", LongType()),
    ("alcaldia", StringType()),
    ("fecha", DateType()),
    ("fuente", StringType()),
    ("volumen_m3", DoubleType()),
)

LEADS = _schema(
    ("id", LongType()),
    ("nombre", StringType()),
    ("email", StringType()),
    ("empresa", StringType()),
    ("interes", StringType()),
    ("mensaje", StringType()),
    ("status", StringType()),
    ("fecha_registro", TimestampNTZType()),
)

LEAD_STATUS_CHANGES = _schema(
    ("change_id", LongType()),
    ("lead_id", LongType()),
    ("nuevo_estatus", StringType()),
    ("fecha_cambio", TimestampNTZType()),
)

ANOMALIAS = _schema(
    ("id", LongType()),
    ("alcaldia", StringType()),
    ("poblacion", LongType()),
    ("consumo_total", DoubleType()),
    ("desviacion_consumo", DoubleType()),
    ("es_anomalia", BooleanType()),
    ("riesgo", StringType()),
    ("fecha_analisis", TimestampNTZType()),
)

# Derived tables written by the jobs.
MASTER = _schema(
    ("alcaldia", StringType()),
    ("superficie_km2", DoubleType()),
    ("poblacion", LongType()),
    ("consumo_total", DoubleType()),
    ("total_reportes", LongType()),
    ("consumo_per_capita", DoubleType()),
    ("densidad_poblacional", DoubleType()),
)

ACCOUNT_MASTER = _schema(
    ("account_id", LongType()),
    ("alcaldia", StringType()),
    ("habitantes", IntegerType()),
    ("consumo_total", DoubleType()),
    ("total_reportes", LongType()),
    ("consumo_per_capita", DoubleType()),
    ("densidad_poblacional", DoubleType()),
)

TABLES: dict[str, StructType] = {
    "boroughs": BOROUGHS,
    "census": CENSUS,
    "zone_aliases": ZONE_ALIASES,
    "reservoir_levels": RESERVOIR_LEVELS,
    "accounts": ACCOUNTS,
    "meter_readings": METER_READINGS,
    "readings_archive": METER_READINGS,
    "fault_reports": FAULT_REPORTS,
    "sector_inflows": SECTOR_INFLOWS,
    "leads": LEADS,
    "lead_status_changes": LEAD_STATUS_CHANGES,
    "anomalias": ANOMALIAS,
}
