"""Stored scoring models: one row of JSON, written once and loaded by later runs."""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession

from hidrored.operators.isolation import Forest
from hidrored.operators.regression import LinearFit
from hidrored.operators.scoring import Models
from hidrored.sources.store import read_latest, write_version

_WHOLE = ("feature", "left", "right")


def save_models(spark: SparkSession, models: Models, path: str, **extra) -> None:
    """Write ``models`` and other values that JSON can hold as a new version at ``path``."""
    forest = {name: value.tolist() if isinstance(value, np.ndarray) else value
              for name, value in vars(models.forest).items()}
    content = {"centres": np.asarray(models.centres).tolist(), "forest": forest,
               "fit": asdict(models.fit), "threshold": models.threshold, "extra": extra}
    write_version(spark.createDataFrame([(json.dumps(content),)], "modelos string"), path)


def load_models(spark: SparkSession, path: str) -> tuple[Models, dict] | None:
    """The newest stored models and the values saved with them, or None."""
    stored = read_latest(spark, path)
    if stored is None:
        return None
    content = json.loads(stored.first()["modelos"])
    forest = {name: np.array(value, dtype=np.int64 if name in _WHOLE else float)
              if isinstance(value, list) else value for name, value in content["forest"].items()}
    fit = {name: tuple(value) if isinstance(value, list) else value
           for name, value in content["fit"].items()}
    return Models(np.array(content["centres"]), Forest(**forest), LinearFit(**fit),
                  content["threshold"]), content["extra"]
