"""Session helpers: UTC time zone, sensible shuffle defaults, shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str | None = None, app_name: str = "gridlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way every gridlens job expects.

    All derived calendar fields are defined on UTC instants, so the session time zone is
    pinned to UTC.  Adaptive execution is left on so that shuffle partitions are coalesced
    and skewed join partitions split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; hour, date and truncation are all UTC-based."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def work_folder(spark: SparkSession, name: str, given: str | None = None) -> str:
    """``given``, or a new folder below the cluster's shared checkpoint folder for what a job stores."""
    if given:
        return given.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError(f"pass a folder for {name} or set spark.checkpoint.dir to one that all executors share")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
