"""Half-up rounding of ratios and percentages, and the weekend split."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplog.functions import percent_text
from shoplog.operators import metrics


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(-5000, 5000), st.integers(1, 5000)), min_size=1, max_size=30))
def test_percent_text_rounds_half_up(spark, pairs):
    df = spark.createDataFrame([*pairs, (23, 640)], "n long, d long")
    for row in df.select("n", "d", percent_text("n", "d").alias("t")).collect():
        steps = (2 * abs(row.n) * 10**6 + row.d) // (2 * row.d)
        sign = "-" if row.n < 0 and steps else ""
        assert row.t == f"{sign}{steps // 10**4}.{steps % 10**4:04d}%"


def test_category_share_rounds_ties_up(spark):
    # 1 purchase in 8 events is 0.125: a tie at 2 places would round up;
    # at 6 places it is exact.
    rows = [(1, i, 5, "buy" if i == 0 else "pv", 1511700000 + i) for i in range(8)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, category_id long, behavior string, ts long")
    assert metrics.category_conversion(df, places=2).first().cvr == 0.13
    assert metrics.category_conversion(df).first().cvr == 0.125


def test_weekend_lift_uses_saturday_and_sunday(spark):
    board = spark.createDataFrame(
        [(dt.date(2017, 11, 25), 10), (dt.date(2017, 11, 26), 30), (dt.date(2017, 11, 27), 10), (dt.date(2017, 11, 28), 30)],
        "dt date, pv long",
    )
    row = metrics.weekend_lift(board).first()
    assert (row.weekend_avg, row.weekday_avg, row.lift) == (20.0, 20.0, 0.0)
    only_weekend = metrics.weekend_lift(board.where(F.dayofweek("dt").isin(1, 7))).first()
    assert only_weekend.weekday_avg is None and only_weekend.lift is None
