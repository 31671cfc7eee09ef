"""Whole jobs of the nightly behaviour-log run, each a plain function over one
SparkSession. They write their outputs and return what they wrote, read back,
so a caller sees exactly what was published."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, BusinessWindow, GateExpectations
from shoplog.operators import clean, late, metrics, quality, rfm
from shoplog.operators.lines import parse_event_lines
from shoplog.sources import files, warehouse

_log = logging.getLogger(__name__)

DAILY_COUNTS_SCHEMA = "dt date, behavior string, cnt bigint"
USER_COUNTS_SCHEMA = "user_id bigint, pv bigint, cart bigint, fav bigint, buy bigint"


def _read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("sep", "\t").option("dateFormat", "yyyy-MM-dd").csv(path)


def daily_metrics_job(spark: SparkSession, lines: DataFrame, export_path: str, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Landed lines -> events per local day and known behaviour, exported as
    headerless TSV sorted by day then behaviour (one small file: at most four
    rows per calendar day)."""
    events = parse_event_lines(lines).select("behavior", "ts")
    counts = metrics.daily_behavior_counts(events, offset_s)
    files.write_tsv(counts, export_path, sort_by=["dt", "behavior"], single_file=True)
    return _read_tsv(spark, export_path, DAILY_COUNTS_SCHEMA)


def user_agg_job(spark: SparkSession, lines: DataFrame, export_path: str) -> DataFrame:
    """Landed lines -> zero-filled known-behaviour counts per user, exported as
    headerless TSV (user_id, pv, cart, fav, buy), one part file per task."""
    events = parse_event_lines(lines).select("user_id", "behavior")
    counts = metrics.user_behavior_counts(events)
    files.write_tsv(counts, export_path)
    return _read_tsv(spark, export_path, USER_COUNTS_SCHEMA)


def warehouse_detail_build(
    spark: SparkSession,
    db: str,
    raw_path: str,
    raw_format: str = "csv",
    detail_table: str = "detail",
    mode: str = "dynamic",
    window: BusinessWindow = DEFAULT_WINDOW,
) -> DataFrame:
    """Declare the raw table if absent, clean and deduplicate the window and
    write the day-partitioned detail table; returns the stored table."""
    raw_name = warehouse.register_raw_table(spark, db, "raw_events", raw_path, raw_format)
    detail = clean.clean_events(warehouse.read_raw_table(spark, raw_name), window)
    target = f"{db}.{detail_table}"
    warehouse.write_detail(spark, detail, target, mode)
    return warehouse.read_detail(spark, target)


MART_NAMES = ("funnel", "daily_dashboard", "category_conversion")


def warehouse_marts_build(spark: SparkSession, detail_table: str, db: str, mode: str = "ignore") -> DataFrame:
    """Build the funnel, daily dashboard and category marts from the stored
    detail; with mode="ignore" an existing mart is left unchanged. Returns
    (mart, rows) as stored."""
    detail = warehouse.read_detail(spark, detail_table)
    marts = {
        "funnel": metrics.funnel(detail),
        "daily_dashboard": metrics.daily_dashboard(detail),
        "category_conversion": metrics.category_conversion(detail),
    }
    for name, df in marts.items():
        warehouse.save_mart(df, f"{db}.{name}", mode)
    counts = [
        spark.table(f"{db}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        for name in MART_NAMES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


@dataclass(frozen=True)
class AnalysisOutputs:
    funnel: DataFrame
    conversion: DataFrame
    segments: DataFrame
    segment_summary: DataFrame
    daily: DataFrame


def windowed_events(raw: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """The analysis job's population: windowed events, no dedup."""
    return clean.filter_time_window(raw.select("user_id", "behavior", "ts"), window)


def funnel_rfm_analysis(windowed: DataFrame, rollup: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> AnalysisOutputs:
    """The analysis job's results. The funnel (and conversion, derived from
    its user counts) aggregates the events per behaviour; the daily summary
    and RFM figures come from one per (user, day) rollup. Persist `rollup`
    first: the RFM tiles checkpoint eagerly, which runs it right away."""
    funnel = metrics.funnel(windowed)
    segments = rfm.rfm_segments(rfm.rfm_metrics_from_rollup(rollup, offset_s))
    return AnalysisOutputs(
        funnel=funnel,
        conversion=metrics.conversion_from_users(funnel),
        segments=segments,
        segment_summary=rfm.rfm_segment_summary(segments),
        daily=metrics.daily_summary_from_rollup(rollup),
    )


def spark_funnel_rfm_job(spark: SparkSession, raw: DataFrame, out_dir: str, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Funnel, conversion, RFM segment summary and daily summary of the
    windowed events, each overwriting one JSON-lines file. Two aggregations
    read the events: one per behaviour (funnel, conversion) and one per
    (user, day) (daily summary, RFM). Both small results are kept in executor
    memory (spilling to disk) while the outputs are written and released
    afterwards; a lost block is recomputed from the scan. Returns (output,
    rows) read back from what was written."""
    windowed = windowed_events(raw, window)
    rollup = metrics.user_day_rollup(windowed, window.offset_s)
    rollup.persist(StorageLevel.MEMORY_AND_DISK)
    kept = [rollup]
    try:
        res = funnel_rfm_analysis(windowed, rollup, window.offset_s)
        funnel = res.funnel.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(funnel)
        outputs = {
            "funnel": (funnel, ["behavior"]),
            "conversion": (metrics.conversion_from_users(funnel), None),
            "rfm_segments": (res.segment_summary, ["segment"]),
            "daily": (res.daily, ["dt"]),
        }
        for name, (df, order) in outputs.items():
            files.write_json(df, f"{out_dir}/{name}", sort_by=order)
    finally:
        for df in kept:
            df.unpersist()
    return written_rows(spark, out_dir, list(outputs))


def written_rows(spark: SparkSession, out_dir: str, names: list[str]) -> DataFrame:
    """(output, rows) for JSON-lines outputs below out_dir, in one read: one
    JSON object per line, so counting lines needs no schema inference. An
    output that wrote no line counts 0."""
    lines = spark.read.text([f"{out_dir}/{n}" for n in names]).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("output")
    )
    counts = lines.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))
    expected = spark.createDataFrame([(n,) for n in names], "output string")
    joined = expected.join(counts, "output", "left")
    return joined.select("output", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def quality_gate_job(
    spark: SparkSession,
    raw: DataFrame,
    detail_table: str,
    report_path: str,
    expect: GateExpectations = GateExpectations(),
) -> DataFrame:
    """Run the twelve checks over raw, the stored detail and its funnel, write
    the report (also on failure), then enforce: QualityGateFailed is raised
    when a HARD check failed, and SOFT failures are logged."""
    detail = warehouse.read_detail(spark, detail_table)
    checks = quality.dq_gate(raw, detail, expect)
    fixed = spark.createDataFrame(checks.collect(), quality.CHECK_SCHEMA)
    quality.write_report(quality.dq_report(fixed), report_path)
    return quality.enforce(fixed)


def nightly_run(
    spark: SparkSession,
    raw_path: str,
    raw_format: str,
    out_dir: str,
    db: str,
    expect: GateExpectations = GateExpectations(),
) -> DataFrame:
    """The nightly run as one application: raw daily and per-user counts,
    detail rebuilt with full overwrite (no stale day survives), the gate and
    its report, then marts and analyses only when no HARD check failed.
    Raises QualityGateFailed otherwise, after the report is written."""
    window = expect.window
    raw_name = warehouse.register_raw_table(spark, db, "raw_events", raw_path, raw_format)
    raw = warehouse.read_raw_table(spark, raw_name)
    if raw_format == "csv":  # parse the text once; every later step reads typed columns
        warehouse.save_mart(raw, f"{db}.typed_events")
        raw = spark.table(f"{db}.typed_events")
    files.write_tsv(metrics.daily_behavior_counts(raw, window.offset_s), f"{out_dir}/daily_counts",
                    sort_by=["dt", "behavior"], single_file=True)
    files.write_tsv(metrics.user_behavior_counts(raw), f"{out_dir}/user_counts")
    _log.info("raw daily and per-user counts exported to %s", out_dir)
    detail_table = f"{db}.detail"
    warehouse.write_detail(spark, clean.clean_events(raw, window), detail_table, mode="full")
    stale = warehouse.drop_partitions(spark, detail_table, window.first_day, window.last_day)
    _log.info("detail table %s rebuilt; stale days dropped: %s", detail_table, stale or "none")
    checks = quality_gate_job(spark, raw, detail_table, f"{out_dir}/dq_report", expect)
    _log.info("quality gate passed; publishing marts and analyses")
    warehouse_marts_build(spark, detail_table, db, mode="overwrite").collect()
    spark_funnel_rfm_job(spark, raw, f"{out_dir}/analysis", window).collect()
    return checks


def landed_nightly_run(
    spark: SparkSession,
    lines: DataFrame,
    zone: str,
    out_dir: str,
    db: str,
    expect: GateExpectations = GateExpectations(),
) -> DataFrame:
    """The nightly run from the delivered lines on: copy them to the raw zone,
    replacing earlier copies, then nightly_run() over the zone's files."""
    files.land_raw(lines, zone)
    return nightly_run(spark, f"{zone}/lines", "csv", out_dir, db, expect)


def merge_late_events(spark: SparkSession, detail_table: str, late_events: DataFrame,
                      window: BusinessWindow = DEFAULT_WINDOW) -> None:
    """Upsert late events into the stored detail by event key, rewriting only
    the days they touch (dynamic overwrite). Merging the same rows again
    changes nothing; a rerun after a failure gives the same table."""
    merged, _days = late.merge_touched_days(warehouse.read_detail(spark, detail_table), late_events, window)
    warehouse.write_detail(spark, merged, detail_table, mode="dynamic")


def late_data_run(spark: SparkSession, detail_table: str, late_events: DataFrame, db: str, report_path: str,
                  window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Catch up after late data: repair and merge the stored detail, drop the days
    outside the window, check the detail, and only then replace the three marts. The
    report is written even if a check fails; then QualityGateFailed is raised and the
    marts stay as they were. A rerun gives the same tables. Returns the three checks."""
    repair_repeated_keys(spark, detail_table, window.offset_s)
    merge_late_events(spark, detail_table, late_events, window)
    warehouse.drop_partitions(spark, detail_table, window.first_day, window.last_day)
    checks = quality.dq_detail(warehouse.read_detail(spark, detail_table), window)
    fixed = spark.createDataFrame(checks.collect(), quality.CHECK_SCHEMA)
    quality.write_report(quality.dq_report(fixed), report_path)
    quality.enforce(fixed)
    warehouse_marts_build(spark, detail_table, db, mode="overwrite").collect()
    return fixed


def repair_repeated_keys(spark: SparkSession, detail_table: str, offset_s: int = DEFAULT_WINDOW.offset_s) -> list:
    """Maintenance: rewrite the stored days that still hold a repeated key so
    every key has one row. Returns the days rewritten (one row per day)."""
    detail = warehouse.read_detail(spark, detail_table)
    days = [r["dt"] for r in late.repeated_key_days(detail).collect()]
    if days:
        warehouse.write_detail(spark, late.repaired_days(detail, days, offset_s), detail_table, mode="dynamic")
    return days
