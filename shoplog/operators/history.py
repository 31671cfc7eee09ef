"""Analysis of stored quality-gate reports: one row per run and check,
failure streaks, reports whose verdict contradicts their checks, and the range
that a count should lie in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplog.operators.quality import HARD


def distinct_runs(reports: DataFrame) -> DataFrame:
    """One row per run: a report delivered twice repeats whole, so duplicates
    by run_id are dropped (a run_id's copies are identical)."""
    return reports.dropDuplicates(["run_id"])


def report_checks(reports: DataFrame) -> DataFrame:
    """Flatten each run's check entries; runs with NULL checks give no row."""
    runs = distinct_runs(reports).where(F.col("checks").isNotNull())
    flat = runs.select("run_id", "run_ts", "verdict", F.explode("checks").alias("_c"))
    return flat.select(
        "run_id", "run_ts", "verdict",
        F.col("_c.check").alias("check"),
        F.col("_c.level").alias("level"),
        F.col("_c.actual").alias("actual"),
        F.col("_c.expect").alias("expect"),
        F.col("_c.pass").alias("pass"),
    )


def check_fail_streaks(reports: DataFrame) -> DataFrame:
    """Per check: runs reporting it, failures, the longest run of consecutive
    failures among the runs that report it, and the last failed run_id.

    Consecutive failures are found by the difference of two row numbers
    (gaps and islands); runs that do not report the check are not breaks."""
    entries = report_checks(reports).select("check", "run_id", F.col("pass"))
    failed = F.coalesce(~F.col("pass"), F.lit(False))
    by_check = Window.partitionBy("check").orderBy("run_id")
    by_state = Window.partitionBy("check", "_failed").orderBy("run_id")
    marked = entries.withColumn("_failed", failed).withColumn(
        "_island", F.row_number().over(by_check) - F.row_number().over(by_state)
    )
    islands = (
        marked.where("_failed").groupBy("check", "_island").agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("check").agg(F.max("_len").alias("_longest"))
    )
    per_check = entries.groupBy("check").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failures"),
        F.max(F.when(failed, F.col("run_id"))).alias("last_failed_run_id"),
    )
    return per_check.join(islands, "check", "left").select(
        "check", "runs", "failures",
        F.coalesce("_longest", F.lit(0)).cast("bigint").alias("longest_streak"),
        "last_failed_run_id",
    )


def verdict_mismatch(reports: DataFrame) -> DataFrame:
    """Runs with checks whose verdict is NULL or differs from what their HARD
    results imply (FAIL when any HARD entry failed, else PASS)."""
    runs = distinct_runs(reports).where(F.col("checks").isNotNull())
    hard_failures = F.size(F.filter("checks", lambda c: (c["level"] == HARD) & (c["pass"] == F.lit(False))))
    judged = runs.select("run_id", "run_ts", "verdict", hard_failures.cast("bigint").alias("hard_failures"))
    judged = judged.withColumn("expected", F.when(F.col("hard_failures") > 0, "FAIL").otherwise("PASS"))
    bad = judged.where(F.col("verdict").isNull() | (F.col("verdict") != F.col("expected")))
    return bad.select("run_id", "run_ts", "verdict", "expected", "hard_failures")


def _median(values: Column) -> Column:
    ordered, n = F.sort_array(values), F.size(values)
    middle = F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))
    return middle / F.lit(2.0)


def count_limits(reports: DataFrame, checks: Sequence[str] = ("raw_rows", "raw_users", "detail_rows"), width: float = 3.0, least: float = 0.05) -> DataFrame:
    """Each count that a run reported beside the range that earlier runs of the same
    weekday (UTC) let expect: run_id, check, actual, history_runs, low, high, in_range.

    The range is the median of the earlier counts, give or take `width` times their
    median distance from it, or `least` of the median if that is more. Hence one bad
    night hardly moves it. Without earlier runs the range is NULL."""
    entries = report_checks(reports).where(F.col("check").isin(*checks) & F.col("actual").rlike(r"^[0-9]{1,18}\z"))
    weekday = F.pmod(F.floor(F.unix_micros("run_ts") / F.lit(86_400_000_000)), F.lit(7))
    counts = entries.groupBy("run_id", "check", weekday.alias("weekday")).agg(F.max(F.col("actual").cast("bigint")).alias("actual"))
    earlier = Window.partitionBy("check", "weekday").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.withColumn("history", F.collect_list("actual").over(earlier)).withColumn("median", _median(F.col("history")))
    spread = _median(F.transform("history", lambda n: F.abs(n - F.col("median"))))
    reach = F.greatest(width * spread, least * F.col("median"))
    ranges = known.select(
        "run_id", "check", "actual", F.size("history").cast("bigint").alias("history_runs"),
        (F.col("median") - reach).alias("low"), (F.col("median") + reach).alias("high"),
    )
    return ranges.withColumn("in_range", F.col("actual").between(F.col("low"), F.col("high")))
