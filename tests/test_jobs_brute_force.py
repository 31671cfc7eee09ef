"""Queries without expected-result SQL, checked against brute-force Python or
exact Spark answers over the small table sets."""

from __future__ import annotations

import csv
import re

import pyarrow.parquet as pq
import pytest

from shoplog.plans import queries
from tests.conftest import tables_dir

SETS = ("sf0.001", "odd")
_WS = "".join(c for c in map(chr, range(0x10000)) if c.isspace())  # str.strip()'s white space
_INT = re.compile(f"[{_WS}]*[+-]?[0-9]+[{_WS}]*")


def strict_int(text):
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text.strip(_WS))
    return v if -(2**63) <= v < 2**63 else None


def csv_rows(folder):
    """Python's csv module over each landed file, lines in order."""
    table = pq.read_table(f"{folder}/behavior_lines.parquet").to_pylist()
    by_file = {}
    for r in table:
        by_file.setdefault(r["src_file"], []).append((r["line_no"], r["value"]))
    out = []
    for name, lines in by_file.items():
        lines.sort()
        for i, (_, value) in enumerate(lines):
            if i == 0 and value.startswith("\ufeff"):
                value = value[1:]
            value = value[:-1] if value.endswith("\r") else value
            if value.strip(" \t") == "":
                continue
            fields = next(csv.reader([value]))
            fields = (fields + [None] * 5)[:5]
            fields = [None if f == "" else f for f in fields]
            out.append((strict_int(fields[0]), strict_int(fields[1]), strict_int(fields[2]), fields[3], strict_int(fields[4])))
    return sorted(out, key=repr)


@pytest.mark.parametrize("table_set", SETS)
def test_read_events_csv_matches_python_csv(spark, table_set):
    folder = tables_dir(table_set)
    got = sorted(map(tuple, queries.read_events_csv(spark, folder).collect()), key=repr)
    assert got == csv_rows(folder)


def exact(df, key, col):
    return {tuple(r[k] for k in key): r[col] for r in df.collect()}


@pytest.mark.parametrize("table_set", SETS)
def test_approximate_distinct_within_tolerance(spark, table_set):
    folder = tables_dir(table_set)
    pairs = [
        (queries.approx_daily_active_users, "dau_approx", queries.daily_dashboard, "dau", ["dt"]),
        (queries.approx_category_users, "users_approx", queries.category_funnel, "users", ["category_id"]),
        (queries.approx_funnel_users, "users_approx", queries.funnel_windowed, "users", ["behavior"]),
    ]
    for approx_q, acol, exact_q, ecol, key in pairs:
        got = exact(approx_q(spark, folder), key, acol)
        want = exact(exact_q(spark, folder), key, ecol)
        assert got.keys() == want.keys()
        for k, v in want.items():
            assert abs(got[k] - v) <= max(0.05 * v, 1), (approx_q.__name__, k, got[k], v)


@pytest.mark.parametrize("table_set", SETS)
def test_frequency_quantiles_within_rank_error(spark, table_set):
    folder = tables_dir(table_set)
    freqs = sorted(r.frequency for r in queries.rfm_metrics(spark, folder).collect())
    n = len(freqs)
    for r in queries.approx_frequency_quantiles(spark, folder).collect():
        lo = sum(1 for f in freqs if f < r.frequency)
        hi = sum(1 for f in freqs if f <= r.frequency)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.frequency)


def test_mart_and_analysis_jobs_report_what_they_saved(spark):
    folder = tables_dir("sf0.001")
    marts = {r.mart: r.rows for r in queries.warehouse_marts_build(spark, folder).collect()}
    assert marts == {
        "funnel": queries.funnel(spark, folder).count(),
        "daily_dashboard": queries.daily_dashboard(spark, folder).count(),
        "category_conversion": queries.category_conversion(spark, folder).count(),
    }
    outputs = {r.output: r.rows for r in queries.spark_funnel_rfm_job(spark, folder).collect()}
    assert outputs == {
        "funnel": queries.funnel_windowed(spark, folder).count(),
        "conversion": 4,
        "rfm_segments": queries.rfm_segment_summary(spark, folder).count(),
        "daily": queries.daily_summary(spark, folder).count(),
    }


def test_gate_job_and_nightly_run_return_twelve_checks(spark):
    folder = tables_dir("sf0.001")
    gate = {r.check: tuple(r) for r in queries.quality_gate_job(spark, folder).collect()}
    nightly = {r.check: tuple(r) for r in queries.nightly_run(spark, folder).collect()}
    assert len(gate) == 12 and gate == nightly
    report = queries.dq_report(spark, folder).collect()[0]
    assert report.verdict == "FAIL" and len(report.checks) == 12


@pytest.mark.parametrize("table_set", SETS)
def test_analysis_outputs_from_rollup_equal_direct_queries(spark, table_set):
    from shoplog.plans import jobs

    folder = tables_dir(table_set)
    from shoplog.operators import metrics

    windowed = jobs.windowed_events(queries.raw_log(spark, folder))
    rollup = metrics.user_day_rollup(windowed)
    res = jobs.funnel_rfm_analysis(windowed, rollup)
    pairs = [
        (res.funnel, queries.funnel_windowed(spark, folder)),
        (res.conversion, queries.conversion_rates(spark, folder)),
        (res.daily, queries.daily_summary(spark, folder)),
        (res.segments, queries.rfm_segments(spark, folder)),
        (res.segment_summary, queries.rfm_segment_summary(spark, folder)),
    ]
    for got, want in pairs:
        assert got.columns == want.columns
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
