"""The command-line runner resolves jobs, parses parameters and writes results."""

from __future__ import annotations

import os

from hidrored import __main__ as cli


def test_value_parsing():
    assert cli._value("18.5") == 18.5
    assert cli._value("10") == 10
    assert cli._value("0.25,0.5") == [0.25, 0.5]
    assert cli._value("2020-03-01 18:00:00") == "2020-03-01 18:00:00"


def test_job_lookup():
    from hidrored.plans import results
    from hidrored.streaming import feeds
    assert cli._job("results.repair_savings") is results.repair_savings
    assert cli._job("feeds.stream_zone_consumption") is feeds.stream_zone_consumption


def test_runs_a_job_to_a_new_folder(spark, sf0001, tmp_path):
    out = str(tmp_path / "savings")
    cli.main(["results.repair_savings", sf0001, "--param", "tarifa=2.5",
              "--param", "capacidades=0.4,1", "--output", out])
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert [r[0] for r in rows] == [0.4, 1.0]
    assert rows[0][2] == rows[0][1] * 2.5 * 0.4
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
