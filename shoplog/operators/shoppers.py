"""What single users do over time: sessions, carts left behind, the way to a
purchase, retention and profiles.

One account can hold a large share of all events, so events are reduced to a
bounded number of rows per user before any window looks at a user as a whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW
from shoplog.functions import local_day

SESSION_GAP_S = 1800


def session_activity(detail: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per user and local day: sessions, events and events per session. Events
    more than gap_s seconds apart belong to different sessions.

    Events are first reduced to slots of gap_s seconds. Inside a slot no gap is
    long enough to split, so the slots' first and last times decide, and a day has
    only 48 slots of half an hour. Rows without a user are left out."""
    slot = F.floor((F.col("ts") + offset_s) / gap_s)
    slots = detail.where("user_id IS NOT NULL").groupBy("user_id", "dt", slot.alias("slot")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    previous = F.lag("last_ts").over(Window.partitionBy("user_id", "dt").orderBy("slot"))
    opens = F.coalesce(F.col("first_ts") - previous > gap_s, F.lit(True))
    per_day = slots.withColumn("opens", opens).groupBy("user_id", "dt").agg(
        F.count_if("opens").alias("sessions"), F.sum("n").alias("events")
    )
    return per_day.withColumn("events_per_session", F.col("events") / F.col("sessions"))


def _when(behavior: str, value: Column | None = None) -> Column:
    return F.when(F.col("behavior") == behavior, F.col("ts") if value is None else value)


def abandoned_carts(windowed: DataFrame) -> DataFrame:
    """User and item pairs carted and not bought in the same second or later,
    with the last time in the cart and the smallest category of that moment."""
    # The complement of a category sorts the other way round, and NULL sorts lowest.
    last_cart = F.max(_when("cart", F.struct("ts", F.bitwise_not("category_id").alias("category"))))
    pairs = windowed.dropna(subset=["user_id", "item_id"]).groupBy("user_id", "item_id").agg(
        last_cart.alias("cart"), F.max(_when("buy")).alias("bought_ts")
    )
    left = pairs.where(F.col("cart").isNotNull() & (F.col("bought_ts").isNull() | (F.col("bought_ts") < F.col("cart.ts"))))
    return left.select(
        "user_id", "item_id", F.bitwise_not("cart.category").alias("category_id"), F.col("cart.ts").alias("carted_ts")
    )


def purchase_paths(windowed: DataFrame) -> DataFrame:
    """Purchases (user and item pairs) and buyers by what came no later than the
    pair's first purchase: a view, a cart, a favourite."""
    steps = {"viewed": "pv", "carted": "cart", "favourited": "fav"}
    pairs = windowed.dropna(subset=["user_id", "item_id"]).groupBy("user_id", "item_id").agg(
        F.min(_when("buy")).alias("bought_ts"), *[F.min(_when(b)).alias(name) for name, b in steps.items()]
    )
    before = [F.coalesce(F.col(name) <= F.col("bought_ts"), F.lit(False)).alias(name) for name in steps]
    return pairs.where("bought_ts IS NOT NULL").select("user_id", *before).groupBy(*steps).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )


def retention(windowed: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Of the users first seen on a day, how many are active day_no days later."""
    days = windowed.where("user_id IS NOT NULL").select("user_id", local_day("ts", offset_s).alias("dt")).distinct()
    first = F.min("dt").over(Window.partitionBy("user_id"))  # one row per day of the window at most
    active = (
        days.withColumn("first_dt", first)
        .groupBy("first_dt", F.datediff("dt", "first_dt").alias("day_no"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    cohort = F.max(F.when(F.col("day_no") == 0, F.col("active_users"))).over(Window.partitionBy("first_dt"))
    return active.select(
        "first_dt", "day_no", cohort.alias("cohort_users"), "active_users", (F.col("active_users") / cohort).alias("retention")
    )


def user_profiles(detail: DataFrame) -> DataFrame:
    """One row per user: first and last day, active days, events, purchases,
    distinct items, and the category of most events (the smallest on ties).

    Events are counted by day, item and category first, so that no task holds sets of
    values or the events of a busy account."""
    known = detail.where("user_id IS NOT NULL")
    per_day = known.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("behavior") == "buy").alias("buys"))
    figures = per_day.groupBy("user_id").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"), F.count("dt").alias("active_days"),
        F.sum("n").alias("events"), F.sum("buys").alias("buys"),
    )
    items = known.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n")).groupBy("user_id").agg(F.count("item_id").alias("items"))
    per_category = known.where("category_id IS NOT NULL").groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("n"))
    favourite = per_category.groupBy("user_id").agg(
        F.max(F.struct("n", F.bitwise_not("category_id").alias("category"))).alias("top")
    )
    top = favourite.select("user_id", F.bitwise_not("top.category").alias("top_category_id"))
    return figures.join(items, "user_id").join(top, "user_id", "left")
