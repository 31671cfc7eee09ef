"""Connected components of a graph held in a DataFrame."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.sources.workspace import new_run_dir

_log = logging.getLogger(__name__)


def _stars(pairs: DataFrame) -> DataFrame:
    """pairs (node, other) with each node's smallest neighbour, itself included."""
    hubs = pairs.groupBy("node").agg(F.min("other").alias("hub"))
    return pairs.join(hubs.withColumn("hub", F.least("hub", "node")), "node")


def components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is linked with, for every node of
    edges (columns a and b, whole numbers) but those that are their own component.

    Alternates two steps until nothing changes: larger neighbours are linked to a
    node's smallest neighbour, then smaller ones. Rounds grow with the logarithm of
    the graph. Each is written to the shared folder, so a lost executor costs one
    round; only a count and a checksum come to the driver."""
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    links.write.parquet(f"{folder}/edges")  # each round reads its links several times
    links = spark.read.parquet(f"{folder}/edges")
    state, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both).where("other > node").select(F.col("other").alias("node"), F.col("hub").alias("other"))
        small = _stars(large.distinct())
        hubs = small.select("node", F.col("hub").alias("other"))
        rest = small.where("other != hub").select(F.col("other").alias("node"), F.col("hub").alias("other"))
        path = f"{folder}/{turn}"
        hubs.unionByName(rest).distinct().write.parquet(path)
        links = spark.read.parquet(path)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        _log.info("components: round %d has %d links", turn, now[0])
        if now == state:
            return links.select("node", F.col("other").alias("component"))
        state, turn = now, turn + 1
