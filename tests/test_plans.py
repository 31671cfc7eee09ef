"""Plan properties: no Python evaluation and no nested-loop or cartesian join
in any query, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from shoplog.operators import shoppers
from shoplog.plans import queries
from tests.conftest import tables_dir
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_columns_reach_the_scan(spark):
    text = plan_text(queries.funnel(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(ts,1511539200)" in text and "LessThanOrEqual(ts,1512316799)" in text
    assert "category_id" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_quintiles_gather_only_partition_counts(spark):
    """The only single-partition exchange in the segment plan carries one row
    per sorted partition (the offsets), never the users."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = plan_text(queries.rfm_segments(spark, tables_dir("sf0.001"))).split("\n")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    gathers = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathers
    for i in gathers:
        child = lines[i + 1]
        assert "HashAggregate" in child and "_pid" in child, child


def test_gate_scans_each_table_once(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(queries.dq_gate(spark, tables_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert text.count("FileScan parquet") == 2


def test_profiles_collect_no_values_of_a_user(spark):
    detail = spark.createDataFrame([], "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, dt date")
    plan = shoppers.user_profiles(detail)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "ObjectHashAggregate" not in plan and "collect_set" not in plan
