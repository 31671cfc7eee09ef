"""Late-arriving events: profile their delay, measure what they add to the
stored detail, and merge them into it by event key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_COLUMNS, EVENT_KEY, BusinessWindow
from shoplog.functions import local_day
from shoplog.operators.clean import dedup_events, filter_time_window, with_local_day


def late_rows(late: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Late events inside the business window."""
    return filter_time_window(late, window)


def late_arrival_profile(late: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Per local day of the event: rows, smallest and largest landing delay in
    seconds, rows that landed before their ts and rows over a day late."""
    lag = (F.floor(F.unix_micros("arrived_at") / 1_000_000) - F.col("ts")).cast("bigint")
    rows = late.where(F.col("ts").isNotNull()).select(local_day("ts", offset_s).alias("dt"), lag.alias("_lag"))
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_lag").alias("min_lag_s"),
        F.max("_lag").alias("max_lag_s"),
        F.count_if(F.col("_lag") < 0).alias("early_rows"),
        F.count_if(F.col("_lag") > 86400).alias("over_day_rows"),
    )


def _key_presence(keys: DataFrame, stored: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """`keys` (distinct) with a flag telling whether `stored` holds each key.

    Only the stored days that late keys fall on are read (the day list is
    bounded by the window's length, so it is broadcast; on the partitioned
    detail table this prunes partitions). Stored keys are made distinct before
    the left join, so the join is one row per late key; NULL parts match NULL."""
    days = keys.select(local_day("ts", offset_s).alias("dt")).distinct()
    held = (
        stored.join(F.broadcast(days), "dt", "left_semi")
        .select(*EVENT_KEY).distinct().withColumn("_held", F.lit(True))
    )
    cond = None
    for k in EVENT_KEY:
        part = keys[k].eqNullSafe(held[k])
        cond = part if cond is None else cond & part
    joined = keys.join(held, cond, "left")
    return joined.select(*[keys[c] for c in keys.columns], F.coalesce(held["_held"], F.lit(False)).alias("held"))


def late_arrival_impact(late: DataFrame, detail: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per local day of late rows in the window: late rows, distinct keys the
    stored detail lacks (new) and distinct keys it already holds (re-sent)."""
    in_window = late_rows(late, window)
    keyed = in_window.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("_n"))
    flagged = with_local_day(_key_presence(keyed, detail, window.offset_s), window.offset_s)
    return flagged.groupBy("dt").agg(
        F.sum("_n").cast("bigint").alias("late_rows"),
        F.count_if(~F.col("held")).alias("new_keys"),
        F.count_if(F.col("held")).alias("resent_keys"),
    )


def merge_touched_days(detail: DataFrame, late: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> tuple[DataFrame, DataFrame]:
    """(merged rows of the days late rows touch, those days).

    Stored rows of the touched days are read (a broadcast semi-join on dt,
    which prunes the partitioned table), unioned with the late rows and
    reduced to one row per key with the smallest non-null category_id.
    Other days are not read. The day list is bounded by the window."""
    late_in = late_rows(late, window).select(*EVENT_COLUMNS)
    days = with_local_day(late_in, window.offset_s).select("dt").distinct()
    stored = detail.join(F.broadcast(days), "dt", "left_semi").select(*EVENT_COLUMNS)
    merged = with_local_day(dedup_events(stored.unionByName(late_in)), window.offset_s)
    return merged, days


def repeated_key_days(detail: DataFrame) -> DataFrame:
    """Days of the stored detail that still hold a key more than once (rows
    left by loads that did not deduplicate). A maintenance check: it reads
    the whole table once."""
    counts = detail.groupBy(*EVENT_KEY, "dt").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > 1).select("dt").distinct()


def repaired_days(detail: DataFrame, days: list, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """One row per key for the given days, smallest non-null category_id. Only
    those days of a partitioned table are read."""
    stored = detail.where(F.col("dt").isin(days)).select(*EVENT_COLUMNS)
    return with_local_day(dedup_events(stored), offset_s)
