"""The purchase model: it ranks likely buyers first, learns nothing from the day it
predicts, and gives every user a score."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Observation
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW as W
from shoplog.operators.purchases import purchase_scores

SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, dt date"


def detail(spark, events):
    """events: (user, behavior, day of the window from 0)."""
    rows = [(user, 1, 1, behavior, W.first_ts + day * 86400, W.first_day + dt.timedelta(days=day)) for user, behavior, day in events]
    return spark.createDataFrame(rows, SCHEMA)


def scores(events):
    return {row.user_id: (row.score, row.bought) for row in purchase_scores(events, W.first_day, W.last_day).collect()}


def test_steady_buyers_rank_first_and_the_predicted_day_is_not_used(spark):
    steady = [(user, behavior, day) for user in range(20) for day in range(8) for behavior in ("pv", "cart", "buy")]
    viewers = [(user, "pv", day) for user in range(20, 60) for day in range(8)]
    odd = [(None, "buy", 3), (70, None, 7), (71, "BUY", 0), (80, "buy", 8)]
    events = detail(spark, steady + viewers + odd)
    got = scores(events.union(detail(spark, [(1, "buy", 8), (30, "buy", 8), (31, "Buy", 8)])))
    assert set(got) == {*range(60), 70, 71}
    assert min(got[user][0] for user in range(20)) > 0.5 > max(got[user][0] for user in range(20, 60))
    assert {user for user, (_, bought) in got.items() if bought} == {1, 30}
    before = scores(events.where(F.col("dt") < F.lit(W.last_day)))
    assert {user: round(score, 9) for user, (score, _) in got.items()} == {user: round(score, 9) for user, (score, _) in before.items()}


def test_without_earlier_buyers_all_score_zero(spark):
    assert scores(detail(spark, [(1, "pv", 2), (2, "buy", 8), (3, "pv", 7)])) == {1: (0.0, False), 3: (0.0, False)}
    assert scores(detail(spark, [])) == {}


def test_scores_in_a_session_that_has_observed_rows(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    got = scores(detail(spark, [(1, "buy", 6), (1, "buy", 7), (2, "pv", 6), (2, "pv", 7)]))
    assert got[1][0] > got[2][0]
