"""Merging late events: one row per key, reruns change nothing, untouched
days stay as stored; reconciliation of two per-key tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplog.operators import reconcile
from shoplog.plans import jobs
from shoplog.sources import warehouse
from shoplog.sources.workspace import new_database

DETAIL = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, dt date"
LATE = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, arrived_at timestamp, batch_id bigint"
T = 1511700000  # local day 2017-11-26
D26, D22 = dt.date(2017, 11, 26), dt.date(2017, 11, 22)
STALE_TS = 1511300000  # local day 2017-11-22, outside the window


def test_merge_collapses_keys_and_is_idempotent(spark):
    db = new_database(spark, "merge")
    table = f"{db}.detail"
    stored = spark.createDataFrame([
        (1, 1, 9, "pv", T, D26), (1, 1, 4, "pv", T, D26),
        (2, 1, 3, "pv", STALE_TS, D22), (3, 1, 3, "pv", STALE_TS + 1, D22),
    ], DETAIL)
    warehouse.create_detail_table(spark, table, stored)
    at = dt.datetime(2017, 11, 27)
    late_rows = spark.createDataFrame([
        (1, 1, 2, "pv", T, at, 1), (5, 1, None, "buy", T + 5, at, 1), (6, 1, 1, "pv", 5, at, 1),
    ], LATE)
    assert jobs.repair_repeated_keys(spark, table) == [D26]
    assert jobs.repair_repeated_keys(spark, table) == []
    for _ in range(2):
        jobs.merge_late_events(spark, table, late_rows)
        got = sorted((r.user_id, r.category_id, r.dt) for r in warehouse.read_detail(spark, table).collect())
        assert got == [(1, 2, D26), (2, 3, D22), (3, 3, D22), (5, None, D26)]


def test_merge_stopped_halfway_loses_nothing(spark, monkeypatch):
    """The write stops after its files are written and before any day is moved; then
    a rerun gives the table of an undisturbed run."""
    table = f"{new_database(spark, 'stopped')}.detail"
    warehouse.create_detail_table(spark, table, spark.createDataFrame([(1, 1, 1, "pv", T, D26), (2, 1, 1, "pv", T, D26)], DETAIL))
    late_rows = spark.createDataFrame([(3, 1, 1, "buy", T, dt.datetime(2017, 11, 27), 1)], LATE)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "sorted", stop, raising=False)
        with pytest.raises(Stopped):
            jobs.merge_late_events(spark, table, late_rows)
    assert warehouse.read_detail(spark, table).count() == 2
    jobs.merge_late_events(spark, table, late_rows)
    assert sorted(r.user_id for r in warehouse.read_detail(spark, table).collect()) == [1, 2, 3]


def test_reconcile_null_safe_keys_and_fill(spark):
    left = spark.createDataFrame([("a", 2), (None, 1)], "k string, cnt bigint")
    right = spark.createDataFrame([("a", 3), ("b", 4)], "k string, cnt bigint")
    got = sorted(map(tuple, reconcile.reconcile(left, right, ["k"], "cnt", "l", "r").collect()), key=repr)
    assert got == sorted([("a", 2, 3, -1), (None, 1, None, 1), ("b", None, 4, -4)], key=repr)
    filled = reconcile.reconcile(left, right, ["k"], "cnt", "l", "r", fill_zero=True)
    assert filled.where(F.col("k") == "b").first()["l"] == 0


def test_reconcile_several_metrics(spark):
    left = spark.createDataFrame([("d1", 5, 2), ("d2", 1, 1)], "dt string, pv bigint, buy bigint")
    right = spark.createDataFrame([("d1", 4, 2), ("d3", 7, 0)], "dt string, pv bigint, buy bigint")
    got = {(r.dt, r.metric): (r.left, r.right, r.diff)
           for r in reconcile.reconcile_metrics(left, right, ["dt"], ["pv", "buy"]).collect()}
    assert got == {
        ("d1", "pv"): (5.0, 4.0, 1.0), ("d1", "buy"): (2.0, 2.0, 0.0),
        ("d2", "pv"): (1.0, None, 1.0), ("d2", "buy"): (1.0, None, 1.0),
        ("d3", "pv"): (None, 7.0, -7.0), ("d3", "buy"): (None, 0.0, 0.0),
    }
