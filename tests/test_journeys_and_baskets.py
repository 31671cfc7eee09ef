"""Single cases of the journey, basket and day-range operators that the table sets do
not show: worked examples, large baskets, busy accounts and empty input."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_SCHEMA
from shoplog.operators import baskets, journeys, user_days

T = DEFAULT_WINDOW.first_ts
HOUR = 3600


def log(spark, rows):
    return spark.createDataFrame([(u, i, 1, b, T + s) for u, i, b, s in rows], EVENT_SCHEMA)


def test_time_to_purchase_allows_for_users_who_are_no_longer_watched(spark):
    events = log(spark, [(1, 1, "pv", 0), (1, 1, "buy", 2 * HOUR), (2, 1, "pv", 9 * HOUR), (3, 1, "pv", 5 * HOUR)])
    found = journeys.time_to_purchase(events, last_ts=T + 10 * HOUR).collect()
    assert [tuple(r) for r in found] == [(2, 2, 1, 0.5)]


def test_ordered_funnel_needs_one_view_in_reach_of_both_steps(spark):
    day = 86400
    events = log(spark, [
        (1, 1, "pv", 0), (1, 2, "cart", day), (1, 3, "buy", day),  # just in time
        (2, 1, "pv", 0), (2, 1, "cart", day), (2, 1, "buy", day + 1),  # bought too late
        (3, 1, "cart", 5), (3, 1, "pv", 6), (3, 1, "buy", 7),  # carted before the view
        (4, 1, "pv", 5), (4, 1, "cart", 5), (4, 1, "buy", 5),  # all in one second
        (5, 1, "pv", 0), (5, 1, "pv", day), (5, 1, "cart", day + 9), (5, 1, "buy", 2 * day),  # by the second view
    ])
    found = {r.behavior: (r.users, r.base_users) for r in journeys.ordered_funnel(events).collect()}
    assert found == {"pv": (5, 5), "cart": (4, 5), "buy": (3, 5)}
    assert [r.rate for r in journeys.ordered_funnel(events.limit(0)).collect()] == [None] * 3


def test_only_the_account_without_rest_is_a_crawler(spark):
    person = [(2, 1, "pv", (d * 24 + h) * HOUR) for d in range(5) for h in range(14)]
    events = log(spark, [(1, 1, "pv", h * HOUR) for h in range(72)] + person + [(3, 1, "pv", 0)])
    found = journeys.crawler_accounts(events).collect()
    assert [(r.user_id, r.events, r.quiet_share) for r in found] == [(1, 72, 1 / 3)]


def test_related_items_in_blocks(spark):
    held = {u: {(u * i * i) % 23 for i in range(u % 9 + 1)} for u in range(60)}
    events = log(spark, [(u, i, "buy", 0) for u, items in held.items() for i in items] * 2)
    common = Counter(pair for items in held.values() for pair in combinations(sorted(items), 2))
    expected = set()
    for item in range(23):
        near = {a + b - item: n for (a, b), n in common.items() if item in (a, b)}
        best = sorted(near, key=lambda i: (-near[i], i))[:4]
        expected |= {(item, rank + 1, other, near[other]) for rank, other in enumerate(best)}
    for block_items in (500, 2):
        assert {tuple(r) for r in baskets.related_items(events, 4, block_items).collect()} == expected


def test_a_large_basket_is_spread_over_tasks(spark):
    bought = spark.range(5_000).select(F.lit(1).cast("long").alias("user_id"), F.col("id").alias("item_id"))
    pairs = baskets.common_buyers(bought)
    assert pairs.count() == 5_000 * 4_999 // 2
    sizes = bought.select(F.pmod(F.xxhash64("item_id"), F.lit(10)).alias("block")).groupBy("block").count()
    assert sizes.agg(F.max("count")).first()[0] < 2 * baskets.BLOCK_ITEMS


def test_users_of_ranges_with_ids_of_any_size(spark):
    events = log(spark, [(u, 1, "pv", d * 86400) for d in range(3) for u in (-5, 0, 32768, 32769, 10**9 + d)])
    store = user_days.user_bitmaps(events)
    ranges = spark.createDataFrame([(dt.date(2017, 11, 25), dt.date(2017, 11, 27)), (dt.date(2018, 1, 1), dt.date(2018, 1, 2))], "first_dt date, last_dt date")
    found = {r.first_dt.year: (r.users, r.pv_users, r.buy_users) for r in user_days.active_users(store, ranges).collect()}
    assert found == {2017: (7, 7, 0), 2018: (0, 0, 0)}
