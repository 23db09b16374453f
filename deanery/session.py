"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "deanery",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A SparkSession configured the way the jobs expect.

    AQE re-plans joins and coalesces partitions at run time and splits skewed
    join partitions; timestamps have no zone, so the session zone is pinned to
    UTC; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``, also made the checkpoint folder.

    Lineage cuts and job-owned tables go here. The deployment sets it to
    shared storage; a machine-local folder would be lost with its executor.
    Only a single-machine (local) session without a setting gets a scratch
    folder of its own, as tests do.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir(dir) checkpoints into dir/<context id>; the shared folder is dir.
        return current.rstrip("/").rsplit("/", 1)[0]
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="deanery-shared-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
