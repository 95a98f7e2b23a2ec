"""Session settings and shared storage locations.

Trip times are wall-clock values with no zone. Every job therefore pins the
session time zone to UTC, so that converting between wall-clock and epoch
values never shifts a time (daylight-saving gaps would otherwise corrupt
trip keys).
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

#: Settings a cluster session should carry for these jobs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "hackline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_wall_clock(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so wall-clock conversions are exact."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``); the caller configures it.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints")
    return found.rstrip("/")


def _configured_dir(spark: SparkSession) -> str:
    """The shared folder as it was configured; Spark adds a new folder to it for each application."""
    return (spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(shared_dir(spark))).rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/hackline/{purpose}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder under the shared folder that a job keeps for one source from run to run."""
    name = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{_configured_dir(spark)}/hackline/{purpose}/{name}"


def warehouse_dir(spark: SparkSession) -> str:
    """Root under which published tables keep their data directories."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
