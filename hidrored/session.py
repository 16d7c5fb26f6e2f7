"""Spark session and storage-location helpers."""

from __future__ import annotations

import logging
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: ANSI arithmetic, UTC session clock (all stored
# timestamps are zone-less wall-clock values), adaptive query execution with
# skew-join splitting for the hot borough and the bulk account.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

STORE_CONF = "spark.hidrored.store.dir"


def build_session(app_name: str = "hidrored", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh scratch folder, so
    tests and single-machine runs work; on a cluster a missing setting is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="hidrored-ckpt-")
    sc.setCheckpointDir(scratch)
    log.warning("spark.checkpoint.dir unset; using local scratch folder %s", scratch)
    return scratch


def store_dir(spark: SparkSession, *parts: str) -> str:
    """Folder where jobs keep the tables they write (masters, results, quarantine).

    ``spark.hidrored.store.dir`` when set; otherwise a ``store`` folder under the
    checkpoint folder.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = f"{checkpoint_dir(spark)}/store"
    path = "/".join([root.rstrip("/"), *parts])
    return path


def local_path(path: str) -> str | None:
    """The filesystem path of a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on any Hadoop filesystem."""
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``hidrored`` importable by the Python workers of this application.

    Jobs that run Python on executors (``mapInPandas``) send functions of this
    package to the workers. Once per application the package is zipped and
    added with ``addPyFile``, which distributes it to every executor, so jobs
    work however the driver was started.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import hidrored
    package_dir = os.path.dirname(os.path.abspath(hidrored.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="hidrored-code-"), "hidrored.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
