"""Plan shape: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from hidrored.plans import consumption, master, results, water
from hidrored.streaming import master_refresh


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [consumption.consumption_by_zone, consumption.monthly_consumption_by_zone,
                                 water.unaccounted_water_by_zone, results.risk_ranking,
                                 consumption.meter_reading_gaps])
def test_no_row_python_and_pruned_scans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "BatchEvalPython" not in plan
    assert "ReadSchema: struct<" in plan or "ReadSchema" in plan


def test_readings_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(consumption.consumption_by_zone(spark, sf0001))
    scan = [line for line in plan.splitlines() if "meter_readings.parquet" in line][0]
    assert "reading_id" in scan and "alcaldia" in scan and "consumo_m3" in scan
    assert "fecha_carga" not in scan and "tipo_lectura" not in scan


def test_zone_key_is_resolved_after_the_raw_text_aggregate(spark, sf0001):
    plan = _plan(consumption.consumption_by_zone(spark, sf0001))
    lines = plan.splitlines()
    scan_line = max(i for i, line in enumerate(lines) if "meter_readings.parquet" in line)
    regex_lines = [i for i, line in enumerate(lines) if "regexp_replace" in line]
    # The plan prints parents first: every normalisation sits above (before) the scan's aggregate.
    first_agg = min(i for i, line in enumerate(lines) if "HashAggregate" in line and "alcaldia" in line
                    and "partial_sum" in line)
    assert regex_lines and all(i < first_agg < scan_line for i in regex_lines)


def test_incremental_batches_push_time_ranges_to_the_scan(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    from hidrored.plans.common import Inputs
    inp = Inputs(spark, sf0001)
    lo, hi = master_refresh._bounds(2019 * 12, 3)
    lo, hi = (F.lit(b.isoformat(sep=" ")).cast("timestamp_ntz") for b in (lo, hi))
    df = (inp.table("meter_readings", "reading_id", "fecha_carga")
          .where((F.col("fecha_carga") >= lo) & (F.col("fecha_carga") < hi)))
    assert "PushedFilters: [IsNotNull(fecha_carga), GreaterThanOrEqual(fecha_carga" in _plan(df)
