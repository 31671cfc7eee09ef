"""Session settings suited to the jobs on a large cluster.

Adaptive execution re-plans at run time: it coalesces small shuffle
partitions, splits skewed ones (one crawler account can hold a tenth of the
log) and converts joins whose build side turns out small. Applications pass
these to their own SparkSession builder; the operators never change session
settings themselves."""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    # Broadcast only small build sides; every explicit broadcast in the
    # library is bounded by construction (stage names, partitions, days).
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # User scores are checkpointed; their files go once no result needs them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str, checkpoint_dir: str | None = None, **overrides: str) -> SparkSession:
    """A session with RECOMMENDED_CONF plus overrides. checkpoint_dir must be
    storage every executor reaches; it is used only when the cluster names
    none in spark.checkpoint.dir."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    if not sc.getCheckpointDir() and not sc.getConf().get("spark.checkpoint.dir", None) and checkpoint_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return spark
