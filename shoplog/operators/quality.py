"""The data-quality gate: twelve checks over the raw log, the stored detail
table and its funnel, a JSON report, and an enforce step.

Every check yields one row (check, level, actual, expect, pass). A HARD
failure fails the run; a SOFT failure only warns. A metric that cannot be
measured (NULL) fails its check. The gate reads each table once; the funnel's
figures come from the same aggregate as the detail's."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_KEY, KNOWN_BEHAVIORS, BusinessWindow, GateExpectations
from shoplog.functions import percent_text

_log = logging.getLogger(__name__)

HARD = "HARD"
SOFT = "SOFT"
CHECK_ORDER: tuple[str, ...] = (
    "raw_rows", "raw_users", "null_users", "raw_bad_ts", "behavior_enum",
    "detail_bad_ts", "detail_rows", "date_window", "duplicate_keys",
    "cleaning_loss", "funnel_anchor", "funnel_monotonic",
)
CHECK_SCHEMA = "check string, level string, actual string, expect string, pass boolean"


class QualityGateFailed(RuntimeError):
    """Raised by enforce() when a HARD check failed; carries the check rows."""

    def __init__(self, failed: list[str], checks: DataFrame):
        super().__init__("HARD quality checks failed: " + ", ".join(failed))
        self.failed = failed
        self.checks = checks


# --- metrics: one aggregate expression per measured figure -----------------

def raw_metrics(allowed: Sequence[str] = KNOWN_BEHAVIORS) -> dict[str, Column]:
    return {
        "rows": F.count(F.lit(1)),
        "users": F.count_distinct("user_id"),
        "null_users": F.count_if(F.col("user_id").isNull()),
        "bad_ts": F.count_if(F.col("ts").isNull() | (F.col("ts") <= 0)),
        "bad_behavior": F.count_if(~F.coalesce(F.col("behavior").isin(list(allowed)), F.lit(False))),
    }


def detail_metrics(keys: Sequence[str] = EVENT_KEY) -> dict[str, Column]:
    return {
        "rows": F.count(F.lit(1)),
        "bad_ts": F.count_if(F.col("ts").isNull() | (F.col("ts") <= 0)),
        "min_dt": F.min("dt"),
        "max_dt": F.max("dt"),
        # A struct is never NULL, so keys with NULL parts are counted like others.
        "keys": F.count_distinct(F.struct(*keys)),
    }


def funnel_metrics() -> dict[str, Column]:
    def stage(b: str, col: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("behavior") == b, F.col(col))), F.lit(0)).cast("bigint")

    return {
        "pv": stage("pv", "cnt"),
        "cart": stage("cart", "cnt"),
        "buy": stage("buy", "cnt"),
        "buy_users": stage("buy", "users"),
    }


def _measure(df: DataFrame, metrics: dict[str, Column], names: Sequence[str]) -> DataFrame:
    return df.agg(*[metrics[n].alias(n) for n in names])


# --- check rows: each turns measured columns into one struct ---------------

def _row(name: str, level: str, actual: Column, expect: Column | str, ok: Column) -> Column:
    exp = expect if isinstance(expect, Column) else F.lit(expect)
    return F.struct(
        F.lit(name).alias("check"),
        F.lit(level).alias("level"),
        actual.cast("string").alias("actual"),
        exp.cast("string").alias("expect"),
        F.coalesce(ok, F.lit(False)).alias("pass"),
    )


def _text(c: Column) -> Column:
    return c.cast("string")


def check_raw_rows(rows: Column, n: int) -> Column:
    return _row("raw_rows", HARD, _text(rows), str(n), rows == n)


def check_raw_users(users: Column, n: int) -> Column:
    return _row("raw_users", SOFT, _text(users), str(n), users == n)


def check_null_users(null_users: Column) -> Column:
    return _row("null_users", HARD, _text(null_users), "0", null_users == 0)


def check_raw_bad_ts(bad_ts: Column, limit: int = 500) -> Column:
    return _row("raw_bad_ts", SOFT, _text(bad_ts), f"<{limit}", bad_ts < limit)


def check_behavior_enum(bad_behavior: Column) -> Column:
    return _row("behavior_enum", HARD, _text(bad_behavior), "0", bad_behavior == 0)


def check_detail_bad_ts(bad_ts: Column) -> Column:
    return _row("detail_bad_ts", HARD, _text(bad_ts), "0", bad_ts == 0)


def check_detail_rows(rows: Column, n: int) -> Column:
    return _row("detail_rows", HARD, _text(rows), str(n), rows == n)


def check_date_window(min_dt: Column, max_dt: Column, first, last) -> Column:
    actual = F.concat(F.date_format(min_dt, "yyyy-MM-dd"), F.lit("~"), F.date_format(max_dt, "yyyy-MM-dd"))
    ok = (min_dt >= F.lit(first)) & (max_dt <= F.lit(last))
    return _row("date_window", HARD, actual, f"{first.isoformat()}~{last.isoformat()}", ok)


def check_duplicate_keys(rows: Column, keys: Column) -> Column:
    dup = rows - keys
    return _row("duplicate_keys", HARD, _text(dup), "0", dup == 0)


def check_cleaning_loss(raw_rows: Column, detail_rows: Column, limit: float = 0.05) -> Column:
    loss = F.when(raw_rows > 0, F.lit(1.0) - detail_rows / raw_rows)
    return _row("cleaning_loss", SOFT, percent_text(raw_rows - detail_rows, raw_rows), f"<{limit * 100:g}%", loss < limit)


def check_funnel_anchor(buy: Column, buy_users: Column, events: int, users: int) -> Column:
    actual = F.concat_ws(",", _text(buy), _text(buy_users))
    actual = F.when(buy.isNotNull() & buy_users.isNotNull(), actual)
    return _row("funnel_anchor", HARD, actual, f"{events},{users}", (buy == events) & (buy_users == users))


def check_funnel_monotonic(pv: Column, cart: Column, buy: Column) -> Column:
    actual = F.when(
        pv.isNotNull() & cart.isNotNull() & buy.isNotNull(),
        F.concat_ws(",", _text(pv), _text(cart), _text(buy)),
    )
    return _row("funnel_monotonic", SOFT, actual, "pv>=cart,pv>=buy", (pv >= cart) & (pv >= buy))


def _rows(measured: DataFrame, *checks: Column) -> DataFrame:
    return measured.select(F.inline(F.array(*checks)))


# --- single checks ---------------------------------------------------------

def dq_raw_rows(raw: DataFrame, n: int) -> DataFrame:
    m = _measure(raw, raw_metrics(), ["rows"])
    return _rows(m, check_raw_rows(F.col("rows"), n))


def dq_raw_users(raw: DataFrame, n: int) -> DataFrame:
    m = _measure(raw, raw_metrics(), ["users"])
    return _rows(m, check_raw_users(F.col("users"), n))


def dq_null_users(raw: DataFrame) -> DataFrame:
    m = _measure(raw, raw_metrics(), ["null_users"])
    return _rows(m, check_null_users(F.col("null_users")))


def dq_raw_bad_ts(raw: DataFrame, limit: int = 500) -> DataFrame:
    m = _measure(raw, raw_metrics(), ["bad_ts"])
    return _rows(m, check_raw_bad_ts(F.col("bad_ts"), limit))


def dq_behavior_enum(raw: DataFrame, allowed: Sequence[str] = KNOWN_BEHAVIORS) -> DataFrame:
    m = _measure(raw, raw_metrics(allowed), ["bad_behavior"])
    return _rows(m, check_behavior_enum(F.col("bad_behavior")))


def dq_detail_bad_ts(detail: DataFrame) -> DataFrame:
    m = _measure(detail, detail_metrics(), ["bad_ts"])
    return _rows(m, check_detail_bad_ts(F.col("bad_ts")))


def dq_detail_rows(detail: DataFrame, n: int) -> DataFrame:
    m = _measure(detail, detail_metrics(), ["rows"])
    return _rows(m, check_detail_rows(F.col("rows"), n))


def dq_date_window(detail: DataFrame, first, last) -> DataFrame:
    m = _measure(detail, detail_metrics(), ["min_dt", "max_dt"])
    return _rows(m, check_date_window(F.col("min_dt"), F.col("max_dt"), first, last))


def dq_duplicate_keys(detail: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    m = _measure(detail, detail_metrics(keys), ["rows", "keys"])
    return _rows(m, check_duplicate_keys(F.col("rows"), F.col("keys")))


def dq_cleaning_loss(raw: DataFrame, detail: DataFrame, limit: float = 0.05) -> DataFrame:
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    m = _measure(detail, detail_metrics(), ["rows"])
    return _rows(m, check_cleaning_loss(raw_rows, F.col("rows"), limit))


def dq_funnel_anchor(funnel: DataFrame, events: int, users: int) -> DataFrame:
    m = _measure(funnel, funnel_metrics(), ["buy", "buy_users"])
    return _rows(m, check_funnel_anchor(F.col("buy"), F.col("buy_users"), events, users))


def dq_funnel_monotonic(funnel: DataFrame) -> DataFrame:
    m = _measure(funnel, funnel_metrics(), ["pv", "cart", "buy"])
    return _rows(m, check_funnel_monotonic(F.col("pv"), F.col("cart"), F.col("buy")))


# --- the gate ---------------------------------------------------------------

def _stored_figures(detail: DataFrame) -> DataFrame:
    """Every figure of the detail and of its funnel, from one scan: one row per
    event key with its number of rows, then one row in all."""
    per_key = detail.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )

    def rows(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")

    behavior = F.col("behavior")
    return per_key.agg(
        rows(F.lit(True)).alias("rows"),
        rows(F.col("ts").isNull() | (F.col("ts") <= 0)).alias("bad_ts"),
        F.min("first_dt").alias("min_dt"),
        F.max("last_dt").alias("max_dt"),
        F.count(F.lit(1)).alias("keys"),
        *[rows(behavior == b).alias(b) for b in ("pv", "cart", "buy")],
        F.count_distinct(F.when(behavior == "buy", F.col("user_id"))).alias("buy_users"),
    )


def dq_gate(raw: DataFrame, detail: DataFrame, expect: GateExpectations = GateExpectations()) -> DataFrame:
    """All twelve checks in one query. The detail's figures enter the raw
    aggregate's row as a struct-valued scalar subquery, so each table is scanned
    once. Empty tables still give twelve rows."""
    d = _stored_figures(detail).select(F.struct("*").alias("d")).scalar()
    measured = raw.agg(*[v.alias(k) for k, v in raw_metrics().items()])
    w = expect.window
    r = F.col
    return _rows(
        measured,
        check_raw_rows(r("rows"), expect.raw_rows),
        check_raw_users(r("users"), expect.raw_users),
        check_null_users(r("null_users")),
        check_raw_bad_ts(r("bad_ts"), expect.raw_bad_ts_limit),
        check_behavior_enum(r("bad_behavior")),
        check_detail_bad_ts(d["bad_ts"]),
        check_detail_rows(d["rows"], expect.detail_rows),
        check_date_window(d["min_dt"], d["max_dt"], w.first_day, w.last_day),
        check_duplicate_keys(d["rows"], d["keys"]),
        check_cleaning_loss(r("rows"), d["rows"], expect.cleaning_loss_limit),
        check_funnel_anchor(d["buy"], d["buy_users"], expect.buy_events, expect.buy_users),
        check_funnel_monotonic(d["pv"], d["cart"], d["buy"]),
    )


def dq_detail(detail: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """The checks that need the stored detail alone: times, days and repeated keys."""
    d = _measure(detail, detail_metrics(), ["rows", "keys", "bad_ts", "min_dt", "max_dt"])
    return _rows(
        d,
        check_detail_bad_ts(F.col("bad_ts")),
        check_date_window(F.col("min_dt"), F.col("max_dt"), window.first_day, window.last_day),
        check_duplicate_keys(F.col("rows"), F.col("keys")),
    )


def dq_report(checks: DataFrame) -> DataFrame:
    """One row: run_ts, the check rows as structs sorted by check name, and
    verdict FAIL when any HARD check failed (SOFT failures alone give PASS)."""
    entry = F.struct("check", "level", "actual", "expect", "pass")
    hard_failed = F.bool_or((F.col("level") == HARD) & ~F.col("pass"))
    made_at = datetime.now(timezone.utc)  # one time, however often the report is evaluated
    return checks.agg(
        F.lit(made_at).alias("run_ts"),
        F.sort_array(F.collect_list(entry)).alias("checks"),
        F.when(F.coalesce(hard_failed, F.lit(False)), "FAIL").otherwise("PASS").alias("verdict"),
    )


def write_report(report: DataFrame, path: str, mode: str = "append") -> None:
    """Write the report as JSON lines; the history accumulates by default."""
    report.coalesce(1).write.mode(mode).json(path)


def enforce(checks: DataFrame) -> DataFrame:
    """Raise QualityGateFailed when any HARD check failed; otherwise return
    the checks. Only the twelve check rows reach the driver."""
    rows = checks.collect()
    failed = [r["check"] for r in rows if r["level"] == HARD and not r["pass"]]
    for r in rows:
        if r["level"] == SOFT and not r["pass"]:
            _log.warning("quality check %s failed: actual=%s expect=%s", r["check"], r["actual"], r["expect"])
    fixed = checks.sparkSession.createDataFrame(rows, CHECK_SCHEMA)
    if failed:
        raise QualityGateFailed(failed, fixed)
    return fixed
