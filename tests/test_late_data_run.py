"""The catch-up run, the audit of a merge, the copy by user and the limits from history
in single cases. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_SCHEMA
from shoplog.operators import history, reconcile
from shoplog.operators.clean import clean_events
from shoplog.operators.quality import QualityGateFailed
from shoplog.plans import jobs
from shoplog.sources import files, warehouse
from shoplog.sources.workspace import new_database, new_run_dir

T = DEFAULT_WINDOW.first_ts


def detail(spark, users):
    return clean_events(spark.createDataFrame([(u, 1, 1, "pv", T + u) for u in users], EVENT_SCHEMA))


def test_marts_change_only_if_the_checks_pass(spark, monkeypatch):
    db = new_database(spark, "catch_up")
    warehouse.create_detail_table(spark, f"{db}.detail", detail(spark, range(5)))
    late = spark.createDataFrame([(9, 1, 1, "buy", T)], EVENT_SCHEMA)
    reports = new_run_dir(spark, "reports")
    for _ in range(2):
        jobs.late_data_run(spark, f"{db}.detail", late, db, reports)
        assert {r.behavior: r.cnt for r in spark.table(f"{db}.funnel").collect()} == {"pv": 5, "buy": 1}
    monkeypatch.setattr(jobs.warehouse, "drop_partitions", lambda *_: [])
    old = detail(spark, [7]).withColumn("dt", F.lit(dt.date(2017, 11, 1)))
    warehouse.write_detail(spark, old, f"{db}.detail")
    with pytest.raises(QualityGateFailed) as failed:
        jobs.late_data_run(spark, f"{db}.detail", late, db, reports)
    assert failed.value.failed == ["date_window"]
    assert sum(r.cnt for r in spark.table(f"{db}.funnel").collect()) == 6
    assert sorted(r.verdict for r in spark.read.json(reports).collect()) == ["FAIL", "PASS", "PASS"]


def test_a_saved_mart_keeps_its_table(spark, monkeypatch):
    mart = f"{new_database(spark, 'marts')}.numbers"
    warehouse.save_mart(spark.range(3), mart)
    statements = []
    real = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, text, *a, **k: statements.append(text) or real(self, text, *a, **k))
    warehouse.save_mart(spark.range(5), mart)
    assert spark.table(mart).count() == 5 and not any("DROP" in s for s in statements)
    warehouse.save_mart(spark.range(2).select(F.col("id").alias("other")), mart)
    assert spark.table(mart).columns == ["other"] and spark.table(mart).count() == 2


def test_every_planted_difference_is_found(spark):
    rows = spark.range(3_000).select("id", F.when(F.col("id") % 3 > 0, F.col("id")).alias("a"), F.lit(None).cast("long").alias("b"))
    moved = rows.withColumn("swap", F.col("id") == 7).select("id", F.expr("if(swap, b, a)").alias("a"), F.expr("if(swap, a, b)").alias("b"))
    changed = moved.where("id != 5").unionByName(rows.where("id = 6"))
    found = {tuple(r) for r in reconcile.differing_rows(rows, changed).collect()}
    assert found == {(5, 5, None, 1, 0), (6, None, None, 1, 2), (7, 7, None, 1, 0), (7, None, 7, 0, 1)}
    assert reconcile.differing_rows(rows, rows.orderBy(F.desc("id"))).isEmpty()


def test_jobs_by_user_read_the_copy_without_a_shuffle(spark):
    table = f"{new_database(spark, 'by_user')}.detail"
    for users in (range(3), range(40)):
        warehouse.write_detail_by_user(detail(spark, [*users] * 2), table, 4)
    stored = spark.table(table)
    assert stored.count() == 40
    per_user = stored.groupBy("user_id").agg(F.max("ts"))
    assert "Exchange" not in per_user._jdf.queryExecution().executedPlan().toString()


def test_a_busy_user_is_sorted_by_several_tasks(spark):
    table = f"{new_database(spark, 'by_user')}.detail"
    first = 1511539200
    busy = spark.range(240).select(F.lit(7).cast("long").alias("user_id"), (first + F.col("id") * 600).alias("ts"))
    nobody = busy.select(F.lit(None).cast("long").alias("user_id"), "ts")
    others = spark.range(100, 130).select(F.col("id").alias("user_id"), F.lit(first).cast("long").alias("ts"))
    events = busy.union(nobody).union(others).select(
        "user_id", F.lit(1).cast("long").alias("item_id"), F.lit(1).cast("long").alias("category_id"), F.lit("pv").alias("behavior"), "ts",
        F.lit(dt.date(2017, 11, 25)).alias("dt"),
    )
    warehouse.write_detail_by_user(events, table, 4, most_rows=60)
    stored = spark.table(table).select("user_id", "ts", "_metadata.file_name", "_metadata.row_index")
    rows = stored.orderBy("file_name", "row_index").collect()
    assert len(rows) == 510
    for user in (7, None):
        mine = [row for row in rows if row.user_id == user]
        assert [row.ts for row in mine] == [first + i * 600 for i in range(240)]
        assert len({row.file_name for row in mine}) == 4
    per_user = spark.table(table).groupBy("user_id").agg(F.count("*").alias("n"))
    assert "Exchange" not in per_user._jdf.queryExecution().executedPlan().toString()
    assert {row.user_id: row.n for row in per_user.collect()} == {7: 240, None: 240} | dict.fromkeys(range(100, 130), 1)


def test_limits_flag_a_bad_day_only(spark):
    runs = [(i, dt.datetime(2026, 8, 3 + 7 * i) if i < 4 else dt.datetime(2026, 9, 7 * (i - 4) + 1), n) for i, n in enumerate([1000, 1010, 990, 400])]
    kind = "run_id long, run_ts timestamp, verdict string, checks array<struct<check string, level string, actual string, expect string, pass boolean>>"
    reports = spark.createDataFrame([(i, when, "PASS", [("raw_rows", "HARD", str(n), "", True), ("raw_users", "SOFT", f"{n}\n", "", True)]) for i, when, n in runs], kind)
    found = {r.run_id: (r.history_runs, r.in_range) for r in history.count_limits(reports).collect()}
    assert found == {0: (0, None), 1: (1, True), 2: (2, True), 3: (3, False)}


def test_source_names_that_look_like_numbers_stay_text(spark, tmp_path):
    lines = spark.createDataFrame([(s, 1, "x") for s in ("0001", "0002", "2017-11-25")], "src_file string, line_no bigint, value string")
    files.land_raw(lines, os.path.join(tmp_path, "zone"))
    found = files.read_landed_lines(spark, os.path.join(tmp_path, "zone"))
    assert sorted(found.collect()) == sorted(lines.collect())
