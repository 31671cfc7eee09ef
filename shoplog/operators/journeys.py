"""How accounts behave over time: the funnel in its true order, the time to a first
purchase, and accounts that never rest.

One account can hold a large share of all events, so events are reduced or dealt by
time before any task looks at an account as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, SECONDS_PER_DAY

HOURS = 24


def ordered_funnel(windowed: DataFrame, limit_s: int = SECONDS_PER_DAY) -> DataFrame:
    """Users who viewed, then carted, then bought, all within limit_s seconds of the
    view: behavior, users, base_users (those who viewed) and rate. The same second counts
    as in order, and items may differ. Without viewers rates are NULL.

    Events are dealt into blocks of limit_s. Views and carts also go to the next block,
    so each block sees all that can precede its own events, and the events of one busy
    account are spread over as many tasks as it has blocks."""
    steps = windowed.where("behavior in ('pv', 'cart', 'buy') and user_id is not null").select("user_id", "ts", "behavior").distinct()
    block = F.floor(F.col("ts") / limit_s)
    blocks = F.when(F.col("behavior") == "buy", F.array(block)).otherwise(F.array(block, block + 1))
    dealt = steps.select("*", F.posexplode(blocks).alias("copied", "block"))
    place = F.array_position(F.array(F.lit("pv"), F.lit("cart"), F.lit("buy")), F.col("behavior"))
    so_far = Window.partitionBy("user_id", "block").orderBy("ts", place).rowsBetween(Window.unboundedPreceding, 0)
    # The latest view is the best one for a cart, and the latest cart's view for a purchase.
    viewed = dealt.withColumn("view", F.max(F.when(F.col("behavior") == "pv", F.col("ts"))).over(so_far))
    carted = viewed.withColumn("cart_view", F.max(F.when(F.col("behavior") == "cart", F.col("view"))).over(so_far))
    own = carted.where("copied = 0")
    reached = own.groupBy("user_id").agg(
        F.bool_or(F.col("behavior") == "pv").alias("pv"),
        F.bool_or((F.col("behavior") == "cart") & (F.col("ts") - F.col("view") <= limit_s)).alias("cart"),
        F.bool_or((F.col("behavior") == "buy") & (F.col("ts") - F.col("cart_view") <= limit_s)).alias("buy"),
    )
    counts = reached.agg(*[F.count_if(stage).alias(stage) for stage in ("pv", "cart", "buy")])
    rows = F.inline(F.array(*[F.struct(F.lit(stage).alias("behavior"), F.col(stage).alias("users"), F.col("pv").alias("base_users")) for stage in ("pv", "cart", "buy")]))
    return counts.select(rows).withColumn("rate", F.try_divide("users", "base_users"))


def time_to_purchase(windowed: DataFrame, last_ts: int = DEFAULT_WINDOW.last_ts) -> DataFrame:
    """The share of users still without a purchase by hours since they were first seen
    (a product-limit estimate): hours, at_risk, bought and not_bought.

    Who has not bought when observation ends at last_ts counts as at risk until then.
    There is one row for each number of hours at which someone bought, so the last steps
    handle no more rows than the window has hours."""
    bought = F.min(F.when(F.col("behavior") == "buy", F.col("ts")))
    users = windowed.where("user_id is not null").groupBy("user_id").agg(F.min("ts").alias("start"), bought.alias("bought_ts"))
    hours = F.floor((F.coalesce("bought_ts", F.lit(last_ts)) - F.col("start")) / 3600).cast("int")
    by_hour = users.groupBy(hours.alias("hours")).agg(F.count("*").alias("ended"), F.count("bought_ts").alias("bought"))
    from_here = Window.orderBy("hours").rowsBetween(0, Window.unboundedFollowing)
    until_here = Window.orderBy("hours").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = by_hour.withColumn("at_risk", F.sum("ended").over(from_here)).where("bought > 0")
    kept = F.collect_list(1 - F.col("bought") / F.col("at_risk")).over(until_here)
    return at_risk.select("hours", "at_risk", "bought", F.aggregate(kept, F.lit(1.0), lambda share, hour: share * hour).alias("not_bought"))


def crawler_accounts(
    windowed: DataFrame, min_event_share: float = 0.01, min_quiet_share: float = 0.2, quiet_hours: int = 8,
    offset_s: int = DEFAULT_WINDOW.offset_s,
) -> DataFrame:
    """Accounts with a large share of all events that are active around the clock:
    user_id, events, event_share and quiet_share, the part of the account's events in its
    quiet_hours quietest hours of the day. Even activity gives a third; people sleep.

    Events are counted by account and hour first, at most 24 rows an account."""
    known = windowed.where("user_id is not null")
    hour = F.pmod(F.floor((F.col("ts") + offset_s) / 3600), F.lit(HOURS))
    hourly = known.groupBy("user_id", hour.alias("hour")).agg(F.count("*").alias("n"))
    accounts = hourly.groupBy("user_id").agg(F.sum("n").alias("events"), F.sort_array(F.collect_list("n")).alias("counts"))
    # hours without events are the quietest, and add nothing
    quietest = F.slice("counts", F.lit(1), F.greatest(F.lit(0), F.size("counts") - (HOURS - quiet_hours)))
    quiet = F.aggregate(quietest, F.lit(0).cast("long"), lambda total, n: total + n)
    shares = accounts.select(
        "user_id", "events", (F.col("events") / known.agg(F.count("*")).scalar()).alias("event_share"), (quiet / F.col("events")).alias("quiet_share")
    )
    return shares.where((F.col("event_share") >= min_event_share) & (F.col("quiet_share") >= min_quiet_share))
