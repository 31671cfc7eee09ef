"""Small hand-built events: the day boundary, the window edges, behaviour
filtering, dedup survivors and the daily / per-user count jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_SCHEMA
from shoplog.operators import clean, metrics

T1 = 1511683200  # 2017-11-26 16:00 at UTC+8
T2 = 1511712000  # 2017-11-27 00:00 at UTC+8


def events(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def ev(user, behavior, ts, item=200, cat=300):
    return (user, item, cat, behavior, ts)


def daily(spark, rows):
    out = metrics.daily_behavior_counts(events(spark, rows)).collect()
    return sorted((r.dt.isoformat(), r.behavior, r.cnt) for r in out)


def test_daily_counts_basic_and_midnight(spark):
    assert daily(spark, [ev(100, "pv", T1), ev(100, "buy", T1)]) == [
        ("2017-11-26", "buy", 1), ("2017-11-26", "pv", 1)]
    assert daily(spark, [ev(100, "pv", T2)]) == [("2017-11-27", "pv", 1)]


def test_daily_counts_sum_and_end_to_end(spark):
    rows = [ev(100, "pv", T1)] * 3 + [ev(100, "buy", T2)] * 2
    assert daily(spark, rows) == [("2017-11-26", "pv", 3), ("2017-11-27", "buy", 2)]
    rows = [ev(100, "pv", T1), ev(101, "pv", T1), ev(100, "buy", T1), ev(102, "pv", T2)]
    assert daily(spark, rows) == [("2017-11-26", "buy", 1), ("2017-11-26", "pv", 2), ("2017-11-27", "pv", 1)]


def test_user_counts_zero_fill_and_unknown(spark):
    rows = [ev(100, "pv", T1), ev(100, "fav", T1), ev(100, "click", T1)]
    got = [tuple(r) for r in metrics.user_behavior_counts(events(spark, rows)).collect()]
    assert got == [(100, 1, 0, 1, 0)]
    rows = [ev(100, "buy", T1), ev(100, "buy", T1), ev(100, "pv", T1), ev(101, "cart", T1)]
    got = sorted(tuple(r) for r in metrics.user_behavior_counts(events(spark, rows)).collect())
    assert got == [(100, 1, 0, 0, 2), (101, 0, 1, 0, 0)]


def test_garbage_ts_counts_per_user_not_per_day(spark):
    rows = [ev(100, "pv", None)]
    assert metrics.user_behavior_counts(events(spark, rows)).count() == 1
    assert metrics.daily_behavior_counts(events(spark, rows)).count() == 0


def test_window_edges_keep_both_bounds(spark):
    rows = [ev(1, "pv", t) for t in (1511539199, 1511539200, 1512316799, 1512316800, None)]
    kept = sorted(r.ts for r in clean.filter_time_window(events(spark, rows)).collect())
    assert kept == [1511539200, 1512316799]


def test_local_day_ignores_session_time_zone(spark):
    rows = [ev(1, "pv", t) for t in (1511711999, 1511712000, -28801, -28800, 99999999999999)]
    expect = [dt.date(2017, 11, 26), dt.date(2017, 11, 27), dt.date(1969, 12, 31), dt.date(1970, 1, 1), None]
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r.dt for r in clean.with_local_day(events(spark, rows)).orderBy(F.monotonically_increasing_id()).collect()]
        assert got == expect, zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_behaviour_filter_is_exact(spark):
    rows = [ev(1, b, T1) for b in ("pv", "PV", " pv", "pv\t", "\uff50\uff56", "p\u200bv", "", None, "buy")]
    kept = sorted(r.behavior for r in clean.filter_behaviors(events(spark, rows)).collect())
    assert kept == ["buy", "pv"]


def test_dedup_keeps_smallest_category_and_groups_nulls(spark):
    rows = [
        (1, 2, 7, "pv", T1), (1, 2, 3, "pv", T1), (1, 2, None, "pv", T1),
        (None, 2, None, "pv", T1), (None, 2, None, "pv", T1),
    ]
    got = sorted(clean.dedup_events(events(spark, rows)).collect(), key=repr)
    assert [tuple(r) for r in got] == sorted([(1, 2, 3, "pv", T1), (None, 2, None, "pv", T1)], key=repr)


def test_cleaning_is_idempotent(spark):
    rows = [(1, 2, 7, "pv", T1), (1, 2, 3, "pv", T1), (2, 3, 4, "buy", T2), (3, 3, 4, "buy", 5)]
    once = clean.clean_events(events(spark, rows))
    twice = clean.clean_events(once.drop("dt"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert all(DEFAULT_WINDOW.first_day <= r.dt <= DEFAULT_WINDOW.last_day for r in once.collect())


def test_number_parsing_is_strict(spark):
    texts = ["12", " 12 ", "+5", "-7", "007", "1_000", "1.5e9", "1511600000.0", "", "NaN", "\uff11\uff12",
             "99999999999999999999", "\u300012\u3000", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    from shoplog.functions import parse_long

    got = [r[0] for r in df.select(parse_long("t")).collect()]
    assert got == [12, 12, 5, -7, 7, None, None, None, None, None, None, None, 12, None]
