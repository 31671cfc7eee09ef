"""The nightly run end to end on landed CSV: a clean night publishes marts
and analyses; a HARD failure writes the report and publishes nothing."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from shoplog.config import GateExpectations
from shoplog.operators.quality import QualityGateFailed
from shoplog.plans import jobs
from shoplog.sources import files
from shoplog.sources.workspace import new_database

LINES_SCHEMA = "src_file string, line_no bigint, value string"
T = 1511700000


def landed(spark):
    rows = []
    for u in range(1, 21):
        for k, b in enumerate(("pv", "pv", "cart", "buy" if u % 2 else "fav")):
            rows.append(f"{u},{u * 10 + k},{u % 3},{b},{T + u * 3600 + k}")
    df = spark.createDataFrame([("day1.csv", i + 1, v) for i, v in enumerate(rows)], LINES_SCHEMA)
    zone = os.path.join(tempfile.mkdtemp(prefix="shoplog-night-"), "zone")
    files.land_raw(df, zone)
    return f"{zone}/lines"


def passing() -> GateExpectations:
    return GateExpectations(raw_rows=80, raw_users=20, detail_rows=80, buy_events=10, buy_users=10)


def test_clean_night_publishes(spark):
    raw = landed(spark)
    out = tempfile.mkdtemp(prefix="shoplog-out-")
    db = new_database(spark, "night")
    checks = {r.check: r for r in jobs.nightly_run(spark, raw, "csv", out, db, passing()).collect()}
    assert all(r["pass"] for r in checks.values() if r.level == "HARD")
    assert spark.catalog.tableExists(f"{db}.funnel") and spark.catalog.tableExists(f"{db}.category_conversion")
    assert os.path.isdir(f"{out}/analysis/rfm_segments")
    reports = [json.loads(line) for name in os.listdir(f"{out}/dq_report") if name.endswith(".json")
               for line in open(f"{out}/dq_report/{name}")]
    assert [r["verdict"] for r in reports] == ["PASS"]


def test_hard_failure_reports_and_publishes_nothing(spark):
    raw = landed(spark)
    out = tempfile.mkdtemp(prefix="shoplog-out-")
    db = new_database(spark, "night")
    wrong = GateExpectations(raw_rows=81, raw_users=20, detail_rows=80, buy_events=10, buy_users=10)
    with pytest.raises(QualityGateFailed) as failed:
        jobs.nightly_run(spark, raw, "csv", out, db, wrong)
    assert failed.value.failed == ["raw_rows"]
    assert not spark.catalog.tableExists(f"{db}.funnel")
    assert os.path.isdir(f"{out}/dq_report") and not os.path.exists(f"{out}/analysis")


def test_run_from_delivered_lines_repeats(spark):
    lines = spark.createDataFrame([("day1.csv", i + 1, f"{i},{i},1,buy,{T + i}") for i in range(20)], LINES_SCHEMA)
    out, db = tempfile.mkdtemp(prefix="shoplog-out-"), new_database(spark, "landed")
    expect = GateExpectations(raw_rows=20, raw_users=20, detail_rows=20, buy_events=20, buy_users=20)
    runs = [jobs.landed_nightly_run(spark, lines, f"{out}/zone", f"{out}/night", db, expect).collect() for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 12
    assert spark.table(f"{db}.typed_events").count() == 20
