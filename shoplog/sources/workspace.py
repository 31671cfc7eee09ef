"""Where jobs write: a fresh folder under the cluster's shared checkpoint
directory, never a machine-local temporary folder."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with
    SparkContext.setCheckpointDir). When the session names none, a folder
    below the session's warehouse directory (where the cluster keeps its
    tables, so every executor reaches it) becomes the checkpoint directory."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        named = sc.getConf().get("spark.checkpoint.dir", None)
        if not named:
            named = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shoplog_checkpoints"
            _log.warning("spark.checkpoint.dir is not set; using %s", named)
        sc.setCheckpointDir(named)
        found = sc.getCheckpointDir()
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path unique to this call, below the shared folder."""
    return f"{shared_dir(spark)}/shoplog/{label}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a database with a unique name whose tables live in a fresh
    shared folder; returns its name."""
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = new_run_dir(spark, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
