"""Session settings and the shared folder for checkpoints and job-owned tables."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. Times in the inputs are UTC. AQE re-plans joins
# and partition counts from runtime statistics and splits skewed join partitions.
# Broadcasts happen only on proven sizes: the planner's estimate-based automatic
# broadcast is off, AQE may still broadcast a side whose shuffle output it has
# measured below the adaptive threshold, and jobs broadcast small catalogues
# explicitly after counting them (operators.relational.join_bounded).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a session supplied by the caller."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and local runs, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("marketlens")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    return prepare_session(spark)


def _context(spark: SparkSession):
    """The SparkContext of a classic session; None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def default_parallelism(spark: SparkSession) -> int:
    sc = _context(spark)
    if sc is not None:
        return max(sc.defaultParallelism, 1)
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def work_dir(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints and the tables jobs write.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh folder of its own; a cluster without the
    setting is an error, as a machine-local folder would not be shared.
    """
    sc = _context(spark)
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc is not None:
        base = sc.getCheckpointDir()
    if not base:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="marketlens-")
        sc.setCheckpointDir(base)
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


RUN_SETTING = "marketlens.run"


def job_dir(spark: SparkSession, job: str, source: str, layout: str = "1") -> str:
    """A stable folder for one job over one input folder.

    Re-running the job over the same input reuses the folder, so stored
    tables are replaced and streaming checkpoints resume. ``layout`` names
    the job's table layout and batch scheme: state written under another
    layout is never resumed or merged into. The optional session setting
    ``marketlens.run`` names a separate namespace (for an environment or a
    fresh run) under the shared folder.
    """
    local = "://" not in source and not source.startswith("table:")
    key = hashlib.sha1((os.path.abspath(source) if local else source).encode()).hexdigest()[:12]
    run = spark.conf.get(RUN_SETTING, "default")
    return f"{work_dir(spark)}/marketlens/{run}/{job}/{key}-v{layout}"
