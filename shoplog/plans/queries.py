"""Named queries over a folder of behaviour-log tables.

Each function takes a SparkSession and the folder holding the tables
(behavior_log, behavior_lines, detail_prior, late_events, quality_reports,
one Parquet file each) and returns a DataFrame. Queries that write (landing,
detail table, marts, reports, streams) use a fresh folder below the
session's shared checkpoint directory, so reruns never collide."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_COLUMNS, KNOWN_BEHAVIORS, GateExpectations
from shoplog.operators import approx, baskets, clean, history, journeys, late, metrics, purchases, quality, reconcile, rfm, shoppers, user_days
from shoplog.plans import jobs
from shoplog.sources import files, warehouse
from shoplog.sources.workspace import new_database, new_run_dir

W = DEFAULT_WINDOW
GATE = GateExpectations()


# --- table access -----------------------------------------------------------

def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "behavior_log").select(*EVENT_COLUMNS)


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "behavior_lines")


def prior_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "detail_prior")


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "late_events")


def gate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "quality_reports")


def windowed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_time_window(raw_log(spark, tables_dir), W)


def detail_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.clean_events(raw_log(spark, tables_dir), W)


def _stored_detail(spark: SparkSession, tables_dir: str, label: str) -> tuple[str, str]:
    """A fresh database holding a detail table copied from detail_prior."""
    db = new_database(spark, label)
    target = f"{db}.detail"
    warehouse.create_detail_table(spark, target, prior_detail(spark, tables_dir))
    return db, target


# --- landing, parsing and the count jobs -------------------------------------

def land_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy landed lines into the raw zone (one text file per source, replacing earlier copies) and
    read the zone back with line numbers."""
    zone = new_run_dir(spark, "raw-zone")
    src = landed_lines(spark, tables_dir)
    files.land_raw(src, zone)
    files.land_raw(src, zone)  # landing again replaces each source, never appends
    return files.read_landed_lines(spark, zone)


def read_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the lines as files, then read them with the CSV reader: quotes honoured, bad numbers
    NULL."""
    zone = new_run_dir(spark, "raw-zone")
    files.land_raw(landed_lines(spark, tables_dir), zone)
    return files.read_events_csv(spark, f"{zone}/lines").select(*EVENT_COLUMNS)


def mr_daily_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count job over landed lines: known behaviours with usable times per local day,
    exported as sorted TSV."""
    return jobs.daily_metrics_job(spark, landed_lines(spark, tables_dir), new_run_dir(spark, "daily-counts"))


def mr_user_agg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user count job over landed lines: zero-filled counts of the four behaviours, exported as
    TSV."""
    return jobs.user_agg_job(spark, landed_lines(spark, tables_dir), new_run_dir(spark, "user-counts"))


# --- warehouse ----------------------------------------------------------------

def warehouse_detail_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse load: declare the raw table, clean the window and write the day-partitioned detail
    table."""
    db = new_database(spark, "warehouse")
    return jobs.warehouse_detail_build(spark, db, f"{tables_dir}/behavior_log.parquet", "parquet", window=W)


def warehouse_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and save the funnel, dashboard and category marts from a fresh detail table, each only
    if absent."""
    db = new_database(spark, "marts")
    jobs.warehouse_detail_build(spark, db, f"{tables_dir}/behavior_log.parquet", "parquet", mode="full", window=W)
    return jobs.warehouse_marts_build(spark, f"{db}.detail", db, mode="ignore")


def write_detail_dynamic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt detail written over a copy of the stored table, replacing only the days it holds."""
    _, target = _stored_detail(spark, tables_dir, "detail_dynamic")
    warehouse.write_detail(spark, detail_population(spark, tables_dir), target, mode="dynamic")
    return warehouse.read_detail(spark, target)


def write_detail_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuilt detail written over a copy of the stored table, removing every earlier day."""
    _, target = _stored_detail(spark, tables_dir, "detail_full")
    warehouse.write_detail(spark, detail_population(spark, tables_dir), target, mode="full")
    return warehouse.read_detail(spark, target)


def read_detail_days(spark: SparkSession, tables_dir: str,
                     first: _dt.date = W.first_day, last: _dt.date = W.last_day) -> DataFrame:
    """Stored detail rows of an inclusive day range."""
    return warehouse.read_detail(spark, f"{tables_dir}/detail_prior.parquet", first, last)


def drop_stale_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the days outside the business window from a copy of the stored detail table."""
    _, target = _stored_detail(spark, tables_dir, "detail_drop")
    warehouse.drop_partitions(spark, target, W.first_day, W.last_day)
    warehouse.drop_partitions(spark, target, W.first_day, W.last_day)  # a second drop changes nothing
    return warehouse.read_detail(spark, target)


def save_mart_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a funnel mart twice in ignore mode: the second save leaves the first rows."""
    db = new_database(spark, "mart_ignore")
    name = f"{db}.funnel"
    warehouse.save_mart(metrics.funnel(prior_detail(spark, tables_dir)), name, mode="ignore")
    warehouse.save_mart(metrics.funnel(detail_population(spark, tables_dir)), name, mode="ignore")
    return spark.table(name)


# --- cleaning -------------------------------------------------------------------

def filter_known_behaviors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose behaviour is exactly pv, cart, fav or buy."""
    return clean.filter_behaviors(raw_log(spark, tables_dir), KNOWN_BEHAVIORS)


def filter_valid_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows whose ts is a usable second (zero and negative kept)."""
    return clean.filter_valid_ts(raw_log(spark, tables_dir))


def filter_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows inside the nine-day business window."""
    return windowed_log(spark, tables_dir)


def with_local_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with their local business day at UTC+8."""
    return clean.with_local_day(raw_log(spark, tables_dir), W.offset_s)


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned detail population: window, one row per event key, business day."""
    return detail_population(spark, tables_dir)


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event key over the whole raw log."""
    return clean.dedup_events(raw_log(spark, tables_dir))


# --- metrics -------------------------------------------------------------------

def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows and distinct users."""
    return metrics.event_totals(raw_log(spark, tables_dir))


def daily_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw events per local day and known behaviour, usable times only."""
    return metrics.daily_behavior_counts(raw_log(spark, tables_dir), W.offset_s)


def user_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled known-behaviour counts per user over the raw log."""
    return metrics.user_behavior_counts(raw_log(spark, tables_dir))


def funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per behaviour on the detail population."""
    return metrics.funnel(detail_population(spark, tables_dir))


def funnel_windowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per behaviour on the windowed raw events."""
    return metrics.funnel(windowed_log(spark, tables_dir))


def stage_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users who viewed, carted or bought in the window."""
    return metrics.stage_users(windowed_log(spark, tables_dir))


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of viewers reached by each stage, with percentage text."""
    return metrics.conversion_rates(windowed_log(spark, tables_dir))


def daily_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users and per-behaviour counts on the detail population."""
    return metrics.daily_dashboard(detail_population(spark, tables_dir))


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily active users, events and purchases on the windowed events."""
    return metrics.daily_summary(clean.with_local_day(windowed_log(spark, tables_dir), W.offset_s))


def category_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: all events, purchases and their share, on the detail population."""
    return metrics.category_conversion(detail_population(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str, k: int = 20, min_events: int = 0) -> DataFrame:
    """The k categories with the highest purchase share, numbered."""
    return metrics.top_categories(category_conversion(spark, tables_dir), k=k, min_events=min_events)


def out_of_window_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the business window removes from usable raw events."""
    return metrics.out_of_window_profile(raw_log(spark, tables_dir), W)


def peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day with the most active users."""
    return metrics.peak_day(daily_dashboard(spark, tables_dir))


def weekend_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily views on weekends against weekdays."""
    return metrics.weekend_lift(daily_dashboard(spark, tables_dir))


def daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and distinct users per day and behaviour on the detail population."""
    return metrics.daily_funnel(detail_population(spark, tables_dir))


def daily_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct viewers, carters, buyers and the buyer share of viewers."""
    return metrics.daily_conversion_rates(detail_population(spark, tables_dir))


def category_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: events per behaviour, distinct users and buyers."""
    return metrics.category_funnel(detail_population(spark, tables_dir))


def dedup_loss_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: windowed rows, detail rows and the share dedup removes."""
    return metrics.dedup_loss_by_day(raw_log(spark, tables_dir), W)


def top_items(spark: SparkSession, tables_dir: str, k: int = 100, min_views: int = 100) -> DataFrame:
    """The items with the most purchases per view on the detail population
    (at least min_views views), numbered 1..k."""
    return metrics.top_items(metrics.item_conversion(detail_population(spark, tables_dir)), k, min_views)


def repurchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers in the window, those who bought at least twice, and their share."""
    return metrics.repurchase_rate(detail_population(spark, tables_dir))


def category_view_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category of the detail population: page views, purchases, and purchases
    per page view."""
    return metrics.category_conversion(detail_population(spark, tables_dir), denominator="pv")


# --- RFM ---------------------------------------------------------------------

def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: recency in days, events and purchases in the window."""
    return rfm.rfm_metrics(windowed_log(spark, tables_dir), W.offset_s)


def recency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency quintile per user, 1 most recent, ties by user id."""
    return rfm.recency_score(rfm_metrics(spark, tables_dir)).select("user_id", "recency_d", "r_score")


def frequency_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency quintile per user, 1 most active, ties by user id."""
    return rfm.frequency_score(rfm_metrics(spark, tables_dir)).select("user_id", "frequency", "f_score")


def rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's scores and rule-based segment."""
    return rfm.rfm_segments(rfm_metrics(spark, tables_dir))


def rfm_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, mean events and mean purchases per segment."""
    return rfm.rfm_segment_summary(rfm_segments(spark, tables_dir))


def segment_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users and events per segment and day."""
    windowed = windowed_log(spark, tables_dir)
    segments = rfm.rfm_segments(rfm.rfm_metrics(windowed, W.offset_s))
    return rfm.segment_daily_activity(clean.with_local_day(windowed, W.offset_s), segments)


def rfm_segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users moving between segments from the stored snapshot to the current window."""
    prior_windowed = clean.filter_time_window(prior_detail(spark, tables_dir).select(*EVENT_COLUMNS), W)
    before = rfm.rfm_segments(rfm.rfm_metrics(prior_windowed, W.offset_s))
    after = rfm_segments(spark, tables_dir)
    return rfm.segment_migration(before, after)


# --- quality ---------------------------------------------------------------------

def dq_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: raw row count equals its anchor."""
    return quality.dq_raw_rows(raw_log(spark, tables_dir), GATE.raw_rows)


def dq_raw_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOFT check: raw distinct users equal their anchor."""
    return quality.dq_raw_users(raw_log(spark, tables_dir), GATE.raw_users)


def dq_null_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: no raw row lacks a user."""
    return quality.dq_null_users(raw_log(spark, tables_dir))


def dq_raw_bad_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOFT check: fewer raw rows than the limit have a missing or non-positive ts."""
    return quality.dq_raw_bad_ts(raw_log(spark, tables_dir), GATE.raw_bad_ts_limit)


def dq_behavior_enum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: every raw behaviour is known."""
    return quality.dq_behavior_enum(raw_log(spark, tables_dir))


def dq_detail_bad_ts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: no stored detail row has a missing or non-positive ts."""
    return quality.dq_detail_bad_ts(prior_detail(spark, tables_dir))


def dq_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: stored detail row count equals its anchor."""
    return quality.dq_detail_rows(prior_detail(spark, tables_dir), GATE.detail_rows)


def dq_date_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: every stored day lies inside the business window."""
    return quality.dq_date_window(prior_detail(spark, tables_dir), W.first_day, W.last_day)


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: no event key appears twice in the stored detail."""
    return quality.dq_duplicate_keys(prior_detail(spark, tables_dir))


def dq_cleaning_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOFT check: the share of raw rows lost before the stored detail stays under the limit."""
    return quality.dq_cleaning_loss(raw_log(spark, tables_dir), prior_detail(spark, tables_dir), GATE.cleaning_loss_limit)


def dq_funnel_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HARD check: purchase events and purchasing users equal their anchors."""
    return quality.dq_funnel_anchor(metrics.funnel(prior_detail(spark, tables_dir)), GATE.buy_events, GATE.buy_users)


def dq_funnel_monotonic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SOFT check: views at least carts and at least purchases."""
    return quality.dq_funnel_monotonic(metrics.funnel(prior_detail(spark, tables_dir)))


def dq_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twelve checks, each table aggregated once."""
    return quality.dq_gate(raw_log(spark, tables_dir), prior_detail(spark, tables_dir), GATE)


def dq_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve checks as one report with a verdict, written as JSON."""
    checks = dq_gate(spark, tables_dir)
    fixed = spark.createDataFrame(checks.collect(), quality.CHECK_SCHEMA)
    report = quality.dq_report(fixed)
    path = new_run_dir(spark, "dq-report")
    quality.write_report(report, path)
    return report


def quality_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build detail, run the gate, write the report; on a HARD failure return the checks the raised
    error carries."""
    db = new_database(spark, "gate")
    jobs.warehouse_detail_build(spark, db, f"{tables_dir}/behavior_log.parquet", "parquet", mode="full", window=W)
    try:
        return jobs.quality_gate_job(spark, raw_log(spark, tables_dir), f"{db}.detail", new_run_dir(spark, "dq-report"), GATE)
    except quality.QualityGateFailed as failed:
        return failed.checks


def nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run end to end; returns the gate's checks (also when a HARD failure stops
    publishing)."""
    db = new_database(spark, "nightly")
    try:
        return jobs.nightly_run(spark, f"{tables_dir}/behavior_log.parquet", "parquet", new_run_dir(spark, "nightly"), db, GATE)
    except quality.QualityGateFailed as failed:
        return failed.checks


def spark_funnel_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis job on the windowed events: funnel, conversion, segment summary and daily summary
    as JSON."""
    return jobs.spark_funnel_rfm_job(spark, raw_log(spark, tables_dir), new_run_dir(spark, "analysis"), W)


def landed_nightly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run from the delivered lines on; returns the gate's checks (also when a HARD
    failure stops publishing)."""
    db, run = new_database(spark, "landed_nightly"), new_run_dir(spark, "landed-nightly")
    try:
        return jobs.landed_nightly_run(spark, landed_lines(spark, tables_dir), f"{run}/zone", f"{run}/out", db, GATE)
    except quality.QualityGateFailed as failed:
        return failed.checks


# --- shoppers -----------------------------------------------------------------------

def user_session_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions and events per session of every user and day."""
    return shoppers.session_activity(detail_population(spark, tables_dir), W.offset_s)


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that users put in the cart and did not buy afterwards."""
    return shoppers.abandoned_carts(windowed_log(spark, tables_dir))


def purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether buyers viewed, carted or favourited an item before first buying it."""
    return shoppers.purchase_paths(windowed_log(spark, tables_dir))


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's new users who come back on each later day."""
    return shoppers.retention(windowed_log(spark, tables_dir), W.offset_s)


def user_profile_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save one profile row per user, and read the table back."""
    target = f"{new_database(spark, 'profiles')}.user_profile"
    warehouse.save_mart(shoppers.user_profiles(detail_population(spark, tables_dir)), target)
    return spark.table(target)


# --- reconciliation -----------------------------------------------------------------

def reconcile_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw daily counts against detail daily counts per day and behaviour."""
    left = daily_behavior_counts(spark, tables_dir)
    detail = clean.filter_behaviors(detail_population(spark, tables_dir))
    right = reconcile.counts_by(detail, ["dt", "behavior"])
    return reconcile.reconcile(left, right, ["dt", "behavior"], "cnt", "left_cnt", "right_cnt")


def reconcile_funnel_windowed_vs_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per behaviour: windowed rows, detail rows and what dedup removed."""
    return metrics.reconcile_funnel_windowed_vs_detail(raw_log(spark, tables_dir), W)


def reconcile_prior_vs_rebuilt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored detail against a fresh rebuild, per day and behaviour."""
    left = reconcile.counts_by(prior_detail(spark, tables_dir), ["dt", "behavior"])
    right = reconcile.counts_by(detail_population(spark, tables_dir), ["dt", "behavior"])
    out = reconcile.reconcile(left, right, ["dt", "behavior"], "cnt", "prior_cnt", "rebuilt_cnt", fill_zero=True)
    return out


# --- late events -------------------------------------------------------------------

def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day: how late late events landed."""
    return late.late_arrival_profile(late_arrivals(spark, tables_dir), W.offset_s)


def late_arrival_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: late rows, new keys and keys the stored detail already holds."""
    return late.late_arrival_impact(late_arrivals(spark, tables_dir), prior_detail(spark, tables_dir), W)


def merge_late_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair repeated keys, then upsert late events into a copy of the stored detail."""
    _, target = _stored_detail(spark, tables_dir, "detail_merge")
    jobs.repair_repeated_keys(spark, target)
    jobs.merge_late_events(spark, target, late_arrivals(spark, tables_dir), W)
    return warehouse.read_detail(spark, target)


def incremental_dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late events, then recompute and store the dashboard rows of the touched days only."""
    db, target = _stored_detail(spark, tables_dir, "dashboard_refresh")
    board = f"{db}.daily_dashboard"
    warehouse.write_days(spark, metrics.daily_dashboard(warehouse.read_detail(spark, target)), board)
    late_in = late.late_rows(late_arrivals(spark, tables_dir), W)
    jobs.repair_repeated_keys(spark, target)
    jobs.merge_late_events(spark, target, late_in, W)
    touched = clean.with_local_day(late_in, W.offset_s).select("dt").distinct()
    fresh = warehouse.read_detail(spark, target).join(F.broadcast(touched), "dt", "left_semi")
    warehouse.write_days(spark, metrics.daily_dashboard(fresh), board)
    stored = spark.table(board).join(F.broadcast(touched), "dt", "left_semi")
    return stored.select("dt", "dau", "pv", "cart", "fav", "buy")


def late_data_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge late events, check the detail and refresh the marts; returns each mart's rows and events."""
    db, target = _stored_detail(spark, tables_dir, "late_data")
    jobs.late_data_run(spark, target, late_arrivals(spark, tables_dir), db, f"{new_run_dir(spark, 'late-data')}/dq_report", W)
    events = {"funnel": "cnt", "daily_dashboard": "pv + cart + fav + buy", "category_conversion": "pv"}
    counts = [
        spark.table(f"{db}.{mart}").agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.expr(n)), F.lit(0)).cast("bigint").alias("events"))
        .select(F.lit(mart).alias("mart"), "rows", "events")
        for mart, n in events.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def detail_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows in which the stored detail differs before and after late events are merged."""
    return reconcile.differing_rows(
        warehouse.read_detail(spark, f"{tables_dir}/detail_prior.parquet"), merge_late_events(spark, tables_dir)
    )


def detail_by_user_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a copy of the cleaned detail laid out by user, and read the table back."""
    target = f"{new_database(spark, 'by_user')}.detail_by_user"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse.write_detail_by_user(detail_population(spark, tables_dir), target, buckets)
    return warehouse.read_detail(spark, target)


# --- journeys, baskets and ranges of days --------------------------------------------

def related_items_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the ten items that most buyers of an item also bought, replacing an earlier table."""
    target = f"{new_database(spark, 'recommendations')}.related_items"
    warehouse.save_mart(baskets.related_items(windowed_log(spark, tables_dir)), target)
    return spark.table(target)


def active_users_by_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each day's users as bitmaps, and count the users of every range of days from them."""
    store = f"{new_database(spark, 'user_days')}.user_bitmaps"
    warehouse.save_mart(user_days.user_bitmaps(windowed_log(spark, tables_dir), W.offset_s), store)
    return user_days.active_users(spark.table(store), user_days.day_ranges(spark, W))


def ordered_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who viewed, then carted, then bought within a day."""
    return journeys.ordered_funnel(windowed_log(spark, tables_dir))


def time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of users still without a purchase, by hours since they were first seen."""
    return journeys.time_to_purchase(windowed_log(spark, tables_dir), W.last_ts)


def crawler_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busy accounts that are active around the clock."""
    return journeys.crawler_accounts(windowed_log(spark, tables_dir), offset_s=W.offset_s)


def purchase_prediction_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each user's probability of buying on the window's last day, learned from the days
    before it, replacing an earlier table."""
    target = f"{new_database(spark, 'predictions')}.purchase_scores"
    warehouse.save_mart(purchases.purchase_scores(detail_population(spark, tables_dir), W.first_day, W.last_day), target)
    return spark.table(target)


# --- stored gate reports -------------------------------------------------------------

def quality_history_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gate reports flattened to one row per run and check."""
    return history.report_checks(gate_reports(spark, tables_dir))


def quality_check_fail_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check: runs, failures and the longest run of consecutive failures."""
    return history.check_fail_streaks(gate_reports(spark, tables_dir))


def quality_verdict_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports whose verdict contradicts their HARD results."""
    return history.verdict_mismatch(gate_reports(spark, tables_dir))


def quality_history_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate's counts beside the range that earlier runs let expect."""
    return history.count_limits(gate_reports(spark, tables_dir))


# --- approximate ------------------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily active users (HyperLogLog++)."""
    return approx.approx_daily_active_users(detail_population(spark, tables_dir))


def approx_category_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per category."""
    return approx.approx_category_users(detail_population(spark, tables_dir))


def approx_funnel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per behaviour."""
    return approx.approx_funnel_users(windowed_log(spark, tables_dir))


def approx_frequency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per user."""
    per_user = windowed_log(spark, tables_dir).groupBy("user_id").agg(F.count(F.lit(1)).alias("frequency"))
    return approx.approx_quantiles(per_user, "frequency", (0.5, 0.9, 0.99))
