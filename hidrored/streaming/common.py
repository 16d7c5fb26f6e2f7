"""Shared pieces of the streaming jobs: sources, folders and idempotent batch sinks."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from hidrored.session import local_path, store_dir
from hidrored.sources import schemas
from hidrored.sources.store import read_partitions, write_partition
from hidrored.sources.tables import table_path


def stream_root(spark: SparkSession, name: str, data_dir: str) -> str:
    """Folder of one streaming job for one source folder (checkpoint and outputs).

    Keyed by the source folder, so two feeds never share a checkpoint.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return store_dir(spark, "streams", name, tag)


# Landed files taken per micro-batch: enough to catch up quickly after a
# pause, few enough to keep each batch's partial output small.
FILES_PER_TRIGGER = 64


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The landed files of a table read as a stream, with the declared schema.

    A table stored as a folder of files is watched as that folder; a table
    stored as one ``<name>.parquet`` file is picked from its parent folder.
    """
    reader = (spark.readStream.schema(schemas.TABLES[name])
                   .option("maxFilesPerTrigger", FILES_PER_TRIGGER))
    path = table_path(data_dir, name)
    lp = local_path(path)
    if lp is not None and os.path.isfile(lp):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def batch_writer(path: str, transform):
    """foreachBatch sink writing ``transform(batch)`` as partition ``batch=<id>`` of a log.

    Each call writes a new committed version of the batch's partition, and
    readers take the newest version per batch, so a batch replayed after a
    restart from the checkpoint replaces its earlier output instead of adding
    to it: exactly-once results on top of at-least-once execution.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partition(transform(batch), path, "batch", str(batch_id))
    return write


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Newest committed output of every micro-batch written by :func:`batch_writer`."""
    out = read_partitions(spark, path, "batch")
    return None if out is None else out.drop("batch")


def run_available(query_builder, checkpoint: str) -> None:
    """Start a stream that processes all available input, then stops."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
