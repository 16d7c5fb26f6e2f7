"""Repeated fault reports against a brute-force search on hand-made rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from hidrored.operators.reports import repeated_reports
from hidrored.operators.zones import ZoneResolver


def brute_force(rows, hours=2):
    out = {}
    for f, t, z, c, k, d in rows:
        best = None
        for f2, t2, z2, c2, k2, d2 in rows:
            if (z2, c2, k2, d2) != (z, c, k, d) or d is None:
                continue
            earlier = t2 < t or (t2 == t and f2 < f)
            if earlier and t - t2 <= timedelta(hours=hours):
                if best is None or (t2, f2) > (best[1], best[0]):
                    best = (f2, t2)
        if best is not None:
            out[f] = best[0]
    return out


def test_repeated_reports_across_bucket_edges(spark):
    rng = random.Random(5)
    base = datetime(2019, 3, 1, 0, 0)
    # Made-up reports: one hot group of identical texts plus a few others,
    # with times on and around the two-hour bucket edges.
    rows = []
    for i in range(400):
        minutes = rng.choice([0, 1, 59, 60, 119, 120, 121, 239, 240]) + 240 * rng.randrange(6)
        text = "fuga en la esquina" if i % 4 else rng.choice(["otra", None, "fuga en la esquina "])
        rows.append((i, base + timedelta(minutes=minutes), "A", "CENTRO", "fuga", text))
    df = spark.createDataFrame(rows, "folio long, fecha_reporte timestamp_ntz, alcaldia string, "
                                     "colonia string, tipo string, descripcion string")
    resolver = ZoneResolver(spark.createDataFrame([("A",)], "alcaldia string"),
                            spark.createDataFrame([], "alias string, alcaldia string"))
    got = {r["folio"]: r["folio_previo"] for r in repeated_reports(resolver, df).collect()}
    assert got == brute_force(rows)
