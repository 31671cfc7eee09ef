"""Recency / frequency scoring and rule-based user segments.

This is not textbook RFM: there is no monetary value, frequency counts all
events, and recency counts calendar days from the user's last event to the
dataset's last event. Score 1 is best on both axes, so `churn_warning` marks
*recent* users with *few* events, and the two score rules outrank having
bought."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW
from shoplog.functions import local_day
from shoplog.sources.workspace import shared_dir

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def rfm_metrics(windowed: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Per user (NULL is one user): recency_d, frequency (all rows) and buy_cnt.

    recency_d is the day difference between the local day of the population's
    latest ts and that of the user's latest ts. The global latest ts is a
    scalar subquery over the events themselves (a scan with a map-side max,
    no shuffle), not a value collected to the Python driver."""
    per_user = windowed.groupBy("user_id").agg(
        F.max("ts").alias("_last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_if(F.col("behavior") == "buy").alias("buy_cnt"),
    )
    overall_last = windowed.agg(F.max("ts")).scalar()
    recency = F.datediff(local_day(overall_last, offset_s), local_day("_last_ts", offset_s))
    return per_user.select("user_id", recency.cast("int").alias("recency_d"), "frequency", "buy_cnt")


def rfm_metrics_from_rollup(rollup: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """rfm_metrics() from a per (user, day) rollup with columns n, buys and
    last_ts."""
    per_user = rollup.groupBy("user_id").agg(
        F.max("last_ts").alias("_last_ts"),
        F.sum("n").cast("bigint").alias("frequency"),
        F.sum("buys").cast("bigint").alias("buy_cnt"),
    )
    overall_last = rollup.agg(F.max("last_ts")).scalar()
    recency = F.datediff(local_day(overall_last, offset_s), local_day("_last_ts", offset_s))
    return per_user.select("user_id", recency.cast("int").alias("recency_d"), "frequency", "buy_cnt")


def global_tiles(df: DataFrame, order: Sequence[Column], n: int, out_col: str) -> DataFrame:
    """Add `out_col`, the ntile(n) of each row in the total `order`, without
    gathering the rows into one partition.

    1. A global sort (range-partitioned, so a hot sort value is split by the
       later sort columns) tags each row with a monotonic id that encodes its
       partition and position; the sorted rows are checkpointed to the
       session's checkpoint directory so both uses below see the same rows.
    2. Rows per partition give each partition's offset: a table with one row
       per partition, small by construction, so it is broadcast.
    3. rank = offset + position + 1, and with q = N div n, e = N mod n the
       first e tiles hold q + 1 rows and the rest q, exactly as ntile does.

    Pass a total order (end it with a unique column) for reproducible tiles.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    fixed = tagged.checkpoint(eager=True)
    pid = F.shiftright("_mid", _PART_SHIFT)
    counts = fixed.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy()).alias("_total"),
    )
    joined = fixed.join(F.broadcast(offsets), pid == F.col("_pid"))
    rank = F.col("_before") + (F.col("_mid") - F.shiftleft("_pid", _PART_SHIFT)) + 1
    q = F.floor(F.col("_total") / n)
    e = F.col("_total") - q * n
    c = e * (q + 1)
    tile = F.when(rank <= c, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        e + F.floor((rank - 1 - c) / F.when(q > 0, q)) + 1
    )
    return joined.select(*df.columns, tile.cast("int").alias(out_col))


def recency_score(rfm: DataFrame, n: int = 5) -> DataFrame:
    """r_score: tiles by recency_d ascending, ties by user_id ascending with
    NULL first; 1 is most recent."""
    order = [F.col("recency_d").asc(), F.col("user_id").asc_nulls_first()]
    return global_tiles(rfm, order, n, "r_score")


def frequency_score(rfm: DataFrame, n: int = 5) -> DataFrame:
    """f_score: tiles by frequency descending, ties by user_id ascending with
    NULL first; 1 is most active."""
    order = [F.col("frequency").desc(), F.col("user_id").asc_nulls_first()]
    return global_tiles(rfm, order, n, "f_score")


@dataclass(frozen=True)
class SegmentRules:
    """Thresholds and labels of the four segments, tried in order."""

    top_score: int = 2
    low_score: int = 4
    high_value_active: str = "high_value_active"
    churn_warning: str = "churn_warning"
    purchaser: str = "purchaser"
    silent_browser: str = "silent_browser"


def segment_label(rules: SegmentRules = SegmentRules()) -> Column:
    """First rule that holds: recent and active; recent but few events (an
    early churn warning); bought at all; otherwise a silent browser."""
    recent = F.col("r_score") <= rules.top_score
    return (
        F.when(recent & (F.col("f_score") <= rules.top_score), rules.high_value_active)
        .when(recent & (F.col("f_score") >= rules.low_score), rules.churn_warning)
        .when(F.col("buy_cnt") > 0, rules.purchaser)
        .otherwise(rules.silent_browser)
    )


def rfm_segments(rfm: DataFrame, n: int = 5, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Score both axes and label each user. The second tiling runs on the
    output of the first, so the two scores need no join."""
    scored = frequency_score(recency_score(rfm, n), n)
    return scored.select(
        "user_id", "recency_d", "frequency", "buy_cnt", "r_score", "f_score",
        segment_label(rules).alias("segment"),
    )


def rfm_segment_summary(segmented: DataFrame) -> DataFrame:
    """Users per segment, mean events to 1 place and mean purchases to 2."""
    return segmented.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.round(F.avg("frequency"), 1).alias("avg_acts"),
        F.round(F.avg("buy_cnt"), 2).alias("avg_buys"),
    )


def segment_daily_activity(windowed_with_dt: DataFrame, segmented: DataFrame) -> DataFrame:
    """Active users (NULL counting as one user) and events per segment and day.

    Events are reduced to one row per (user, day) before the join, so a hot
    account reaches the join as a handful of rows."""
    per_user_day = windowed_with_dt.groupBy("user_id", "dt").agg(F.count(F.lit(1)).alias("_events"))
    seg = segmented.select(F.col("user_id").alias("_uid"), "segment")
    joined = per_user_day.join(seg, per_user_day["user_id"].eqNullSafe(seg["_uid"]))
    return joined.groupBy("segment", "dt").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_events").cast("bigint").alias("events"),
    )


def segment_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Users per (from_segment, to_segment); a side where the user is absent
    is NULL. Users match by user_id with NULL equal to NULL."""
    b = before.select(F.col("user_id").alias("_u0"), F.col("segment").alias("from_segment"))
    a = after.select(F.col("user_id").alias("_u1"), F.col("segment").alias("to_segment"))
    pairs = b.join(a, b["_u0"].eqNullSafe(a["_u1"]), "full_outer")
    return pairs.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("users"))
