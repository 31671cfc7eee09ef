"""Aggregations over a population of events: totals, funnels, daily figures,
per-user counts and per-category conversion.

Distinct users are always exact. Where a query needs several distinct counts
per group, events are first reduced to one row per (group, user) so that no
Expand multiplies the rows and a hot user collapses before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_KEY, KNOWN_BEHAVIORS, SECONDS_PER_DAY, BusinessWindow
from shoplog.functions import percent_text
from shoplog.operators.clean import filter_behaviors, filter_time_window, filter_valid_ts, with_local_day


def _is(behavior: str):
    return F.coalesce(F.col("behavior") == F.lit(behavior), F.lit(False))


def event_totals(events: DataFrame) -> DataFrame:
    """One row: events = all rows, users = distinct non-null user_id."""
    return events.agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_behavior_counts(raw: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Events per local day and known behaviour over the raw log, after dropping
    unknown behaviours and unusable times. Days outside any window are kept;
    absent (dt, behavior) pairs get no row."""
    usable = filter_valid_ts(filter_behaviors(raw.select("behavior", "ts")))
    return (
        with_local_day(usable, offset_s)
        .groupBy("dt", "behavior")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def user_behavior_counts(raw: DataFrame) -> DataFrame:
    """One zero-filled row per user with a known behaviour: pv, cart, fav, buy.
    NULL user_id is one group; ts is never examined. Conditional counts rather
    than pivot, so absent behaviours are 0 instead of NULL."""
    known = filter_behaviors(raw.select("user_id", "behavior"))
    return known.groupBy("user_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in KNOWN_BEHAVIORS]
    )


def funnel(events: DataFrame) -> DataFrame:
    """Events (cnt) and distinct non-null users per behaviour value. Unknown
    values and NULL are groups of their own, so cnt sums to the row count."""
    return events.groupBy("behavior").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_distinct("user_id").alias("users"),
    )


def stage_users(windowed: DataFrame, stages: tuple[str, ...] = ("pv", "cart", "buy")) -> DataFrame:
    """Distinct (behavior, user_id) pairs for the funnel stages; a NULL user is
    one row of its stage."""
    return windowed.where(F.col("behavior").isin(list(stages))).select("behavior", "user_id").distinct()


def conversion_rates(windowed: DataFrame, base: str = "pv", stages: tuple[str, ...] = KNOWN_BEHAVIORS) -> DataFrame:
    """Share of `base` users reached by each stage, one row per stage even when
    absent. Stages are independent distinct counts, so a rate can exceed 1;
    it is NULL when nobody did the base behaviour."""
    users = (
        windowed.where(F.col("behavior").isin(list(stages)))
        .groupBy("behavior")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    return conversion_from_users(users, base, stages)


def conversion_from_users(users: DataFrame, base: str = "pv", stages: tuple[str, ...] = KNOWN_BEHAVIORS) -> DataFrame:
    """Conversion rows from distinct users per behaviour (a funnel's
    behavior and users columns); behaviours outside `stages` are ignored."""
    spark = users.sparkSession
    # One row per stage, so a window over them all is bounded by the stage count.
    names = spark.createDataFrame([(s,) for s in stages], "behavior string")
    joined = names.join(users.select("behavior", "users"), "behavior", "left").select(
        "behavior", F.coalesce("users", F.lit(0)).cast("bigint").alias("users")
    )
    base_users = F.max(F.when(F.col("behavior") == base, F.col("users"))).over(Window.partitionBy())
    with_base = joined.withColumn("base_users", F.coalesce(base_users, F.lit(0)).cast("bigint"))
    rate = F.when(F.col("base_users") > 0, F.col("users") / F.col("base_users"))
    return with_base.select("behavior", "users", "base_users", rate.alias("rate")).withColumn(
        "rate_pct", percent_text("users", F.when(F.col("base_users") > 0, F.col("base_users")))
    )


def user_day_rollup(windowed: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """One row per (user, local day): events n, purchases buys and the latest
    ts, for windowed events (usable ts).

    The daily summary and the RFM figures both derive from it, so a job that
    needs both scans and shuffles the events once. The day is grouped as an
    integer and turned into a DATE after the aggregate, so per-event work is
    two integer operations; a hot account becomes one row per day."""
    shifted = F.col("ts") + F.lit(offset_s)
    day = ((shifted - F.pmod(shifted, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    per_day = windowed.groupBy("user_id", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
        F.max("ts").alias("last_ts"),
    )
    return per_day.select("user_id", F.date_from_unix_date("_day").alias("dt"), "n", "buys", "last_ts")


def daily_summary_from_rollup(rollup: DataFrame) -> DataFrame:
    """daily_summary() from a user_day_rollup: each (user, day) is one row,
    so active users are a plain count of non-null users."""
    return rollup.groupBy("dt").agg(
        F.count_if(F.col("user_id").isNotNull()).alias("dau"),
        F.sum("n").cast("bigint").alias("events"),
        F.sum("buys").cast("bigint").alias("buys"),
    )


def daily_dashboard(detail: DataFrame) -> DataFrame:
    """Per day: distinct active users and a count per known behaviour (0 when
    none). Unknown behaviours only add to dau."""
    return detail.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"),
        *[F.count_if(F.col("behavior") == b).alias(b) for b in KNOWN_BEHAVIORS],
    )


def daily_summary(windowed_with_dt: DataFrame) -> DataFrame:
    """Per day: distinct active users, all events, purchases."""
    return windowed_with_dt.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("behavior") == "buy").alias("buys"),
    )


def category_conversion(detail: DataFrame, places: int = 6, denominator: str = "events") -> DataFrame:
    """Per category over rows with a non-null behaviour: buy = purchases and
    cvr = buy / pv rounded half up. With denominator="events", pv counts all such
    rows; with "pv", only page views, and cvr is NULL where there are none."""
    counted = F.count(F.lit(1)) if denominator == "events" else F.count_if(F.col("behavior") == denominator)
    per_cat = (
        detail.where(F.col("behavior").isNotNull())
        .groupBy("category_id")
        .agg(counted.alias("pv"), F.count_if(F.col("behavior") == "buy").alias("buy"))
    )
    return per_cat.withColumn("cvr", F.round(F.try_divide("buy", "pv"), places))


def top_categories(categories: DataFrame, k: int = 20, by: str = "cvr", min_events: int = 0) -> DataFrame:
    """The k best categories by `by` descending, ties by category_id ascending
    with NULL last, numbered 1..k. Spark runs this as a distributed top-k
    (TakeOrderedAndProject); only k rows meet in the final numbering."""
    order = [F.col(by).desc_nulls_last(), F.col("category_id").asc_nulls_last()]
    top = categories.where(F.col("pv") >= min_events).orderBy(*order).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", "category_id", "pv", "buy", "cvr")


def out_of_window_profile(raw: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """What the window removes from usable raw events (known behaviour, usable
    ts): event count, share of usable events, distinct days and day range."""
    usable = with_local_day(filter_valid_ts(filter_behaviors(raw.select("behavior", "ts"))), window.offset_s)
    outside = ~F.col("ts").between(window.first_ts, window.last_ts)
    out_dt = F.when(outside, F.col("dt"))
    agg = usable.agg(
        F.count_if(outside).alias("events"),
        F.count(F.lit(1)).alias("usable"),
        F.count_distinct(out_dt).alias("days"),
        F.min(out_dt).alias("first_day"),
        F.max(out_dt).alias("last_day"),
    )
    return agg.select(
        "events",
        F.when(F.col("usable") > 0, F.col("events") / F.col("usable")).alias("share"),
        "days",
        "first_day",
        "last_day",
    )


def peak_day(dashboard: DataFrame, by: str = "dau") -> DataFrame:
    """The dashboard row with the largest `by`, ties to the earliest day."""
    return dashboard.orderBy(F.col(by).desc(), F.col("dt").asc()).limit(1)


def weekend_lift(dashboard: DataFrame, metric: str = "pv") -> DataFrame:
    """Mean daily `metric` on Saturdays and Sundays against other days, and
    the relative lift. Each figure is NULL when its inputs are missing."""
    weekend = F.dayofweek("dt").isin(1, 7)
    agg = dashboard.agg(
        F.avg(F.when(weekend, F.col(metric))).alias("weekend_avg"),
        F.avg(F.when(~weekend, F.col(metric))).alias("weekday_avg"),
    )
    lift = F.when(F.col("weekday_avg") != 0, F.col("weekend_avg") / F.col("weekday_avg") - 1)
    return agg.select(
        F.col("weekend_avg").cast("double").alias("weekend_avg"),
        F.col("weekday_avg").cast("double").alias("weekday_avg"),
        lift.cast("double").alias("lift"),
    )


def daily_funnel(detail: DataFrame) -> DataFrame:
    """Events and distinct non-null users per (day, behaviour value)."""
    return detail.groupBy("dt", "behavior").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count_distinct("user_id").alias("users"),
    )


def daily_conversion_rates(detail: DataFrame) -> DataFrame:
    """Per day: distinct viewers, carters and buyers and buyers / viewers.

    Reduces to one row per (day, user) first, so three distinct counts cost
    two plain aggregates instead of an Expand of every row."""
    per_user = detail.groupBy("dt", "user_id").agg(
        *[F.bool_or(_is(b)).alias(f"_{b}") for b in ("pv", "cart", "buy")]
    )
    real = F.col("user_id").isNotNull()
    out = per_user.groupBy("dt").agg(
        *[F.count_if(real & F.col(f"_{b}")).alias(f"{b}_users") for b in ("pv", "cart", "buy")]
    )
    return out.withColumn(
        "buy_rate", F.when(F.col("pv_users") > 0, F.col("buy_users") / F.col("pv_users"))
    )


def category_funnel(detail: DataFrame) -> DataFrame:
    """Per category: events of each known behaviour, distinct users and
    distinct buyers, via one row per (category, user)."""
    per_user = detail.groupBy("category_id", "user_id").agg(
        *[F.count_if(F.col("behavior") == b).alias(b) for b in KNOWN_BEHAVIORS]
    )
    real = F.col("user_id").isNotNull()
    return per_user.groupBy("category_id").agg(
        *[F.sum(b).cast("bigint").alias(b) for b in KNOWN_BEHAVIORS],
        F.count_if(real).alias("users"),
        F.count_if(real & (F.col("buy") > 0)).alias("buyers"),
    )


def key_multiplicity(windowed: DataFrame, keys=EVENT_KEY) -> DataFrame:
    """One row per event key with n = its windowed rows. The detail population
    has exactly these keys, so per-group counts of both populations come from
    one shuffle."""
    return windowed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def dedup_loss_by_day(raw: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per local day in the window: rows before and after dedup, the rows
    removed and their share."""
    keyed = with_local_day(key_multiplicity(filter_time_window(raw, window)), window.offset_s)
    per_day = keyed.groupBy("dt").agg(
        F.sum("n").cast("bigint").alias("windowed_rows"),
        F.count(F.lit(1)).alias("detail_rows"),
    )
    removed = F.col("windowed_rows") - F.col("detail_rows")
    return per_day.select(
        "dt", "windowed_rows", "detail_rows", removed.alias("removed"),
        (removed / F.col("windowed_rows")).alias("removed_share"),
    )


def reconcile_funnel_windowed_vs_detail(raw: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per behaviour value: windowed rows, detail rows and what dedup removed."""
    keyed = key_multiplicity(filter_time_window(raw, window))
    per_b = keyed.groupBy("behavior").agg(
        F.sum("n").cast("bigint").alias("windowed_cnt"),
        F.count(F.lit(1)).alias("detail_cnt"),
    )
    return per_b.withColumn("removed", F.col("windowed_cnt") - F.col("detail_cnt"))


def item_conversion(detail: DataFrame, places: int = 6) -> DataFrame:
    """Per item over rows with a non-null behaviour: views, purchases and
    purchases per view rounded half up (NULL without views). The item-level
    companion of category_conversion, with views as the denominator."""
    per_item = (
        detail.where(F.col("behavior").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count_if(F.col("behavior") == "pv").alias("views"),
            F.count_if(F.col("behavior") == "buy").alias("purchases"),
        )
    )
    rate = F.when(F.col("views") > 0, F.round(F.col("purchases") / F.col("views"), places))
    return per_item.withColumn("buy_per_view", rate)


def top_items(items: DataFrame, k: int = 100, min_views: int = 100) -> DataFrame:
    """The k items with the most purchases per view among items with at least
    min_views views, ties by item_id; a distributed top-k."""
    order = [F.col("buy_per_view").desc_nulls_last(), F.col("item_id").asc_nulls_last()]
    top = items.where(F.col("views") >= min_views).orderBy(*order).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", "item_id", "views", "purchases", "buy_per_view")


def repurchase_rate(windowed: DataFrame) -> DataFrame:
    """Buyers (distinct non-null users with a purchase), repeat buyers (two or
    more purchase events) and their share. Purchases are first counted per
    user, so a hot account reaches the final step as one row."""
    per_user = (
        windowed.where((F.col("behavior") == "buy") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_buys"))
    )
    out = per_user.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("_buys") >= 2).alias("repeat_buyers"),
    )
    return out.withColumn(
        "repeat_share", F.when(F.col("buyers") > 0, F.col("repeat_buyers") / F.col("buyers"))
    )
