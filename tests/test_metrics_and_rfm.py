"""Funnel, conversion, category share and the distributed quintiles."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplog.config import EVENT_SCHEMA
from shoplog.operators import metrics, rfm

T = 1511700000


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_category_share_counts_all_events(spark):
    rows = [(1, 1, 9, b, T + i) for i, b in enumerate(("pv", "cart", "fav", "buy"))]
    got = metrics.category_conversion(events(spark, rows)).collect()
    assert [(r.category_id, r.pv, r.buy, r.cvr) for r in got] == [(9, 4, 1, 0.25)]


def test_conversion_rates_can_exceed_one_and_null_without_viewers(spark):
    rows = [(1, 1, 1, "pv", T), (1, 1, 1, "buy", T), (2, 1, 1, "buy", T)]
    got = {r.behavior: r for r in metrics.conversion_rates(events(spark, rows)).collect()}
    assert got["buy"].rate == 2.0 and got["buy"].rate_pct == "200.0000%"
    assert got["fav"].users == 0 and got["fav"].rate == 0.0
    none = {r.behavior: r for r in metrics.conversion_rates(events(spark, [(2, 1, 1, "buy", T)])).collect()}
    assert none["buy"].rate is None and none["buy"].rate_pct is None and none["pv"].base_users == 0


def test_funnel_counts_sum_to_rows(spark):
    rows = [(u, 1, 1, b, T + u) for u in range(30) for b in ("pv", "cart", None, "odd")]
    f = metrics.funnel(events(spark, rows))
    assert f.agg(F.sum("cnt")).first()[0] == len(rows)


def test_recency_counts_calendar_days(spark):
    last = 1512230399  # 23:59:59 local on 2017-12-02
    rows = [(1, 1, 1, "pv", last), (2, 1, 1, "pv", last + 1)]
    got = {r.user_id: r.recency_d for r in rfm.rfm_metrics(events(spark, rows)).collect()}
    assert got == {1: 1, 2: 0}


def tiles(spark, values, order_desc=False):
    df = spark.createDataFrame([(i, v) for i, v in values], "user_id long, m long")
    metric = F.col("m").desc() if order_desc else F.col("m").asc()
    order = [metric, F.col("user_id").asc_nulls_first()]
    got = rfm.global_tiles(df.repartition(7), order, 5, "tile")
    expected = df.withColumn("tile", F.ntile(5).over(Window.orderBy(*order)))
    return {r.user_id: r.tile for r in got.collect()}, {r.user_id: r.tile for r in expected.collect()}


def test_tiles_split_ties_by_user(spark):
    got, _ = tiles(spark, [(i, 0) for i in range(1, 8)])
    assert [got[i] for i in range(1, 8)] == [1, 1, 2, 2, 3, 4, 5]
    got, _ = tiles(spark, [(i, 0) for i in range(1, 4)])
    assert [got[i] for i in range(1, 4)] == [1, 2, 3]


def test_tiles_equal_ntile_on_skewed_data(spark):
    rnd = random.Random(7)
    for n in (1, 4, 5, 6, 59, 1003):
        values = [(i, 0 if rnd.random() < 0.8 else rnd.randint(0, 9)) for i in range(n)]
        got, expected = tiles(spark, values, order_desc=bool(n % 2))
        assert got == expected, n


def test_tiles_with_null_user(spark):
    df = spark.createDataFrame([(None, 0), (5, 0), (3, 0)], "user_id long, m long")
    order = [F.col("m").asc(), F.col("user_id").asc_nulls_first()]
    got = {r.user_id: r.tile for r in rfm.global_tiles(df, order, 5, "tile").collect()}
    assert got == {None: 1, 3: 2, 5: 3}


def test_segments_partition_users_and_follow_rule_order(spark):
    rows = [(u, 1, 1, "buy" if u % 3 == 0 else "pv", 1512300000 - u * 40000) for u in range(1, 41)
            for _ in range(1 + u % 4)]
    seg = rfm.rfm_segments(rfm.rfm_metrics(events(spark, rows)))
    got = seg.collect()
    assert len(got) == 40
    for r in got:
        if r.r_score <= 2 and r.f_score <= 2:
            assert r.segment == "high_value_active"
        elif r.r_score <= 2 and r.f_score >= 4:
            assert r.segment == "churn_warning"
        elif r.buy_cnt > 0:
            assert r.segment == "purchaser"
        else:
            assert r.segment == "silent_browser"
    summary = rfm.rfm_segment_summary(seg)
    assert summary.agg(F.sum("users")).first()[0] == 40
