"""Each quality check shown passing and failing, the gate on empty tables,
the report verdict and the enforce step."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplog.config import EVENT_SCHEMA, GateExpectations
from shoplog.operators import metrics, quality

T = 1511700000
DETAIL_SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, dt date"
D = dt.date(2017, 11, 27)


def raw(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def detail(spark, rows):
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_null_users_fails_while_distinct_null_keys_pass(spark):
    r = raw(spark, [(None, 1, 1, "pv", T), (None, 2, 1, "pv", T)])
    assert not one(quality.dq_null_users(r))["pass"]
    d = detail(spark, [(None, 1, 1, "pv", T, D), (None, 2, 1, "pv", T, D)])
    assert one(quality.dq_duplicate_keys(d))["pass"]
    dup = detail(spark, [(None, 1, 1, "pv", T, D), (None, 1, 2, "pv", T, D)])
    row = one(quality.dq_duplicate_keys(dup))
    assert (row["actual"], row["pass"]) == ("1", False)


def test_bad_ts_limit_is_strict(spark):
    ok = raw(spark, [(1, 1, 1, "pv", 0)] * 499)
    bad = raw(spark, [(1, 1, 1, "pv", None)] * 500)
    assert one(quality.dq_raw_bad_ts(ok, 500))["pass"]
    row = one(quality.dq_raw_bad_ts(bad, 500))
    assert (row["actual"], row["expect"], row["pass"]) == ("500", "<500", False)


def test_anchor_and_monotonic(spark):
    d = detail(spark, [(1, 1, 1, "buy", T, D), (2, 1, 1, "buy", T + 1, D), (1, 1, 1, "pv", T, D)])
    f = metrics.funnel(d)
    row = one(quality.dq_funnel_anchor(f, 2, 2))
    assert (row["actual"], row["expect"], row["pass"]) == ("2,2", "2,2", True)
    row = one(quality.dq_funnel_monotonic(f))
    assert (row["actual"], row["pass"]) == ("1,0,2", False)


def test_date_window_and_loss(spark):
    d = detail(spark, [(1, 1, 1, "pv", T, dt.date(2017, 11, 22))])
    row = one(quality.dq_date_window(d, dt.date(2017, 11, 25), dt.date(2017, 12, 3)))
    assert (row["actual"], row["expect"], row["pass"]) == ("2017-11-22~2017-11-22", "2017-11-25~2017-12-03", False)
    r = raw(spark, [(1, 1, 1, "pv", T)] * 4)
    row = one(quality.dq_cleaning_loss(r, d, 0.05))
    assert (row["actual"], row["expect"], row["pass"]) == ("75.0000%", "<5%", False)


def test_gate_on_empty_tables_gives_twelve_failing_rows(spark):
    r = raw(spark, [])
    d = detail(spark, [])
    checks = quality.dq_gate(r, d, GateExpectations())
    rows = {x["check"]: x for x in checks.collect()}
    assert sorted(rows) == sorted(quality.CHECK_ORDER)
    assert rows["raw_rows"]["actual"] == "0"
    assert rows["cleaning_loss"]["actual"] is None and not rows["cleaning_loss"]["pass"]
    assert rows["date_window"]["actual"] is None and not rows["date_window"]["pass"]
    assert one(quality.dq_report(checks))["verdict"] == "FAIL"
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(checks)


def test_soft_failures_alone_pass(spark):
    rows = [("raw_users", "SOFT", "1", "2", False), ("raw_rows", "HARD", "3", "3", True)]
    checks = spark.createDataFrame(rows, quality.CHECK_SCHEMA)
    report = one(quality.dq_report(checks))
    assert report["verdict"] == "PASS"
    assert [c["check"] for c in report["checks"]] == ["raw_rows", "raw_users"]
    assert quality.enforce(checks).count() == 2
