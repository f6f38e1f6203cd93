"""Session helpers: the shared checkpoint folder, tables stored in it and a session factory for command-line runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session, registering it with the SparkContext if needed.

    The folder comes from ``spark.checkpoint.dir``, which on a cluster names shared storage. Jobs that cut lineage
    (global ranking, exact quantiles, the segment table) write there. Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh scratch folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name shared storage for jobs that checkpoint")
        configured = tempfile.mkdtemp(prefix="turnstile-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored(df: DataFrame) -> DataFrame:
    """Write rows that a job reads several times to the shared checkpoint folder, and go on from there.

    The rows are kept as Parquet, so every later read loads only its own columns and skips row groups by its filters,
    and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def build_session(app_name: str = "turnstile", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
