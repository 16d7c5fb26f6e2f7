"""Risk rule shared by zone and account scoring and by reclassification.

Alto when the row is anomalous and consumes more than expected; else Medio
when it is anomalous or exceeds the expected consumption by more than the
threshold (an absolute volume, default 500 m3); else Bajo. A null or NaN
deviation makes both comparisons false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALTO, MEDIO, BAJO = "Alto", "Medio", "Bajo"
DEFAULT_THRESHOLD = 500.0


def _clean(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def classify_risk(is_anomaly: Column, deviation: Column,
                  threshold: float = DEFAULT_THRESHOLD) -> Column:
    """``is_anomaly`` is a boolean column (null counts as false)."""
    dev = _clean(deviation.cast("double"))
    flagged = F.coalesce(is_anomaly, F.lit(False))
    over_zero = F.coalesce(dev > 0, F.lit(False))
    over_threshold = F.coalesce(dev > F.lit(float(threshold)), F.lit(False))
    return (F.when(flagged & over_zero, F.lit(ALTO))
             .when(flagged | over_threshold, F.lit(MEDIO))
             .otherwise(F.lit(BAJO)))


def risk_rank(riesgo: Column) -> Column:
    """0 for Alto, 1 Medio, 2 Bajo, 3 for null or anything else."""
    return (F.when(riesgo == ALTO, 0).when(riesgo == MEDIO, 1)
             .when(riesgo == BAJO, 2).otherwise(3))
