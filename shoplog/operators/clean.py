"""Filters, local day and deduplication: the steps that turn the raw log into
the cleaned detail population.

Nothing here filters implicitly. Each function does one thing, and the caller
chooses the population: raw (no window, no dedup), windowed (window only) or
detail (window, then one row per event key)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, EVENT_COLUMNS, EVENT_KEY, KNOWN_BEHAVIORS, BusinessWindow
from shoplog.functions import is_known_behavior, local_day, usable_ts


def filter_behaviors(events: DataFrame, allowed: Sequence[str] = KNOWN_BEHAVIORS) -> DataFrame:
    """Keep rows whose behaviour is exactly one of `allowed` (case-sensitive,
    no trimming). NULL and unknown behaviours are dropped; nothing else is
    examined."""
    return events.where(is_known_behavior("behavior", allowed))


def filter_valid_ts(events: DataFrame) -> DataFrame:
    """Keep rows whose ts is a usable second (local date in years 1..9999).
    Zero and negative seconds stay; NULL goes."""
    return events.where(usable_ts("ts"))


def filter_time_window(events: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """Keep rows with first_ts <= ts <= last_ts. A range on a typed column, so
    Parquet and CSV scans receive it as a pushed filter."""
    return events.where(F.col("ts").between(window.first_ts, window.last_ts))


def with_local_day(events: DataFrame, offset_s: int = DEFAULT_WINDOW.offset_s) -> DataFrame:
    """Add `dt`, the calendar day of ts at UTC+offset, independent of the
    session time zone; NULL for NULL or unusable ts."""
    return events.withColumn("dt", local_day("ts", offset_s))


def dedup_events(events: DataFrame, keys: Sequence[str] = EVENT_KEY) -> DataFrame:
    """One row per event key; NULL key parts group together.

    The survivor's category_id is the smallest non-null one among the key's
    rows (NULL if all are NULL), so the result does not depend on row order.
    An aggregate rather than a window: partial aggregation collapses repeats
    before the shuffle and no sort is needed."""
    others = [c for c in events.columns if c not in keys]
    aggs = [F.min(c).alias(c) for c in others]
    out = events.groupBy(*keys).agg(*aggs) if aggs else events.select(*keys).distinct()
    return out.select(*[c for c in events.columns])


def clean_events(events: DataFrame, window: BusinessWindow = DEFAULT_WINDOW) -> DataFrame:
    """The detail population with its local day: window, dedup, then dt.

    The window filter runs before the shuffle, and dt is derived after the
    aggregate from ts (a key column), so the exchange carries five columns.
    No behaviour or NULL filter is applied."""
    windowed = filter_time_window(events.select(*EVENT_COLUMNS), window)
    return with_local_day(dedup_events(windowed), window.offset_s)
