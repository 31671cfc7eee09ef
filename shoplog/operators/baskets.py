"""Items bought by the same people."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Items of one basket that meet all others of it in one task.
BLOCK_ITEMS = 500


def common_buyers(bought: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """item_id, other_id (the larger id) and common_buyers for each two items that
    someone bought both of. bought: user_id and item_id, one row each.

    A large basket is cut into blocks by a hash of the item. Every item of the basket
    meets every block, each in its own task, so no task holds all pairs of a basket."""
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count("*") / block_items).cast("int").alias("blocks"), F.count("*").alias("n"))
    sized = bought.join(sizes.where("n > 1").drop("n"), "user_id")
    own = F.pmod(F.xxhash64("item_id"), F.col("blocks")).cast("int").alias("block")
    others = sized.select("user_id", F.col("item_id").alias("other_id"), own)
    items = sized.select("user_id", "item_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = items.join(others, ["user_id", "block"]).where("item_id < other_id")
    return pairs.groupBy("item_id", "other_id").agg(F.count("*").alias("common_buyers"))


def related_items(events: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each purchased item the k others that most of its buyers also bought, ranked
    from 1; of equals the smaller id comes first. Buying an item often counts once, and
    rows without a user or item are left out."""
    bought = events.where("behavior = 'buy'").select("user_id", "item_id").dropna().distinct()
    pairs = common_buyers(bought, block_items)
    sides = F.explode(F.array(
        F.struct(F.col("item_id").alias("item"), F.col("other_id").alias("related_item_id")),
        F.struct(F.col("other_id").alias("item"), F.col("item_id").alias("related_item_id")),
    )).alias("side")
    both = pairs.select(sides, "common_buyers").select(F.col("side.item").alias("item_id"), "side.related_item_id", "common_buyers")
    best = Window.partitionBy("item_id").orderBy(F.desc("common_buyers"), "related_item_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "related_item_id", "common_buyers")
