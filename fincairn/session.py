"""Session helpers: a sensible local session and the shared work folder.

Jobs that write intermediate or output data put it under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder is shared storage on a
real cluster, so written tables and checkpoints survive the loss of an
executor.  Only when the setting is missing (a laptop, a test) do we create a
fresh folder of our own and record it in the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fincairn") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, set here only when unset."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = tempfile.mkdtemp(prefix="fincairn-")
        spark.conf.set(CHECKPOINT_CONF, path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return os.path.join(shared_dir(spark), *parts)


_RUNS: dict[str, str] = {}


def run_path(spark: SparkSession, *parts: str) -> str:
    """A path under this application's own run folder (one fresh folder per application)."""
    run = _RUNS.setdefault(spark.sparkContext.applicationId, f"run-{uuid.uuid4().hex[:12]}")
    return work_path(spark, run, *parts)


def input_tag(folder: str) -> str:
    """A short, stable tag of an input folder, for keying outputs derived from it."""
    import hashlib

    absolute = os.path.abspath(folder)
    return os.path.basename(absolute.rstrip("/")) + "-" + hashlib.md5(absolute.encode()).hexdigest()[:8]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")
