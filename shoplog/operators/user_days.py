"""Exact distinct users over any range of days, from a small store of bitmaps.

The store has a bitmap of users for each day and behaviour, cut into buckets of 32,768
user ids. A range's users are the bits set in any of its days, so ranges are answered
without the events, and a new day adds rows without changing old ones. User ids should
be numbered densely, as account ids are; ids far apart need a bucket each."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, KNOWN_BEHAVIORS, BusinessWindow
from shoplog.functions import local_day

ANY = "any"


def user_bitmaps(windowed: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """dt, behavior (a known one, or "any" for events of all kinds), bucket and users, a
    bitmap of the bucket's users. Rows without a user are left out."""
    known = F.when(F.col("behavior").isin(*KNOWN_BEHAVIORS), F.col("behavior"))
    kinds = F.explode(F.array_compact(F.array(F.lit(ANY), known))).alias("behavior")
    users = windowed.where("user_id IS NOT NULL").select(local_day("ts", offset_s).alias("dt"), kinds, "user_id")
    keyed = users.select("dt", "behavior", F.bitmap_bucket_number("user_id").alias("bucket"), F.bitmap_bit_position("user_id").alias("bit"))
    return keyed.groupBy("dt", "behavior", "bucket").agg(F.bitmap_construct_agg("bit").alias("users"))


def day_ranges(spark: SparkSession, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every first_dt and last_dt, in this order, of the window's days."""
    n = (window.last_day - window.first_day).days + 1
    days = [window.first_day + _dt.timedelta(days=i) for i in range(n)]
    return spark.createDataFrame([(a, b) for a in days for b in days if a <= b], "first_dt date, last_dt date")


def active_users(bitmaps: DataFrame, ranges: DataFrame) -> DataFrame:
    """first_dt, last_dt, users and one count for each known behaviour: the exact
    distinct users of each range, 0 where there are none. ranges holds one row for each
    question, so it is broadcast."""
    inside = F.col("dt").between(F.col("first_dt"), F.col("last_dt"))
    merged = bitmaps.join(F.broadcast(ranges), inside).groupBy("first_dt", "last_dt", "behavior", "bucket")
    counted = merged.agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
    totals = counted.groupBy("first_dt", "last_dt").agg(
        *[F.sum(F.when(F.col("behavior") == kind, F.col("n"))).alias(name) for kind, name in _COUNTS.items()]
    )
    return ranges.join(totals, ["first_dt", "last_dt"], "left").fillna(0, list(_COUNTS.values()))


_COUNTS = {ANY: "users"} | {behavior: f"{behavior}_users" for behavior in KNOWN_BEHAVIORS}
