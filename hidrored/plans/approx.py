"""Approximate statistics for very large feeds.

Quantile sketches and HyperLogLog counters merge partial results from every
partition, so a borough holding a third of all readings costs no more than
any other: nothing per group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hidrored.operators.readings import valid_readings
from hidrored.plans.common import Inputs

# Sketch accuracy of percentile_approx: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Size of the distinct-count sketches: 2**14 registers, about 0.8 % standard error.
DISTINCT_BITS = 14


def approx_consumption_quantiles(spark: SparkSession, data_dir: str,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of single-reading consumption per borough."""
    inp = Inputs(spark, data_dir)
    raw = inp.table("meter_readings", "reading_id", "alcaldia", "consumo_m3")
    readings = valid_readings(raw, ["alcaldia"])
    keyed = (inp.resolver.with_key_by_spelling(readings, "alcaldia", "zona",
                                               spellings_from=raw.select("alcaldia"))
             .where(F.col("zona").isNotNull()))
    q = keyed.groupBy("zona").agg(
        F.percentile_approx("consumo_m3", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(F.col("zona").alias("alcaldia"), F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_accounts_by_zone(spark: SparkSession, data_dir: str,
                                     bits: int = DISTINCT_BITS) -> DataFrame:
    """Approximate number of distinct metered accounts per borough (HyperLogLog).

    One sketch for each raw zone text; the sketches of a borough's spellings merge.
    """
    inp = Inputs(spark, data_dir)
    sketches = (inp.table("meter_readings", "alcaldia", "account_id")
                .where(F.col("account_id").isNotNull()).groupBy("alcaldia")
                .agg(F.hll_sketch_agg("account_id", bits).alias("s"), F.count(F.lit(1)).alias("n")))
    keyed = inp.resolver.known_groups(sketches, "alcaldia", "zona", "n")
    return keyed.groupBy(F.col("zona").alias("alcaldia")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("s")).alias("cuentas"))
