"""Fixed vocabulary and the business window shared by every operator."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import types as T

# The four behaviours a valid event may carry: view, add to cart, favourite, buy.
KNOWN_BEHAVIORS: tuple[str, ...] = ("pv", "cart", "fav", "buy")

# An event has no id; these columns identify it. category_id is outside the key.
EVENT_KEY: tuple[str, ...] = ("user_id", "item_id", "ts", "behavior")

# Usable timestamps: seconds whose local date falls in years 1..9999 at UTC+8.
TS_MIN = -62135596800
TS_MAX = 253402271999

SECONDS_PER_DAY = 86400

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)
EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in EVENT_SCHEMA.fields)
DETAIL_COLUMNS: tuple[str, ...] = EVENT_COLUMNS + ("dt",)


@dataclass(frozen=True)
class BusinessWindow:
    """An inclusive range of Unix seconds and the local-day offset it is cut in.

    The default is nine local days at UTC+8, Saturday 2017-11-25 to Sunday
    2017-12-03 (1511539200..1512316799).
    """

    first_ts: int = 1511539200
    last_ts: int = 1512316799
    offset_s: int = 28800

    @property
    def first_day(self) -> _dt.date:
        return _epoch_day(self.first_ts + self.offset_s)

    @property
    def last_day(self) -> _dt.date:
        return _epoch_day(self.last_ts + self.offset_s)

    @classmethod
    def from_days(cls, first: _dt.date, last: _dt.date, offset_s: int = 28800) -> "BusinessWindow":
        epoch = _dt.date(1970, 1, 1)
        lo = (first - epoch).days * SECONDS_PER_DAY - offset_s
        hi = ((last - epoch).days + 1) * SECONDS_PER_DAY - offset_s - 1
        return cls(lo, hi, offset_s)


def _epoch_day(seconds: int) -> _dt.date:
    return _dt.date(1970, 1, 1) + _dt.timedelta(days=seconds // SECONDS_PER_DAY)


DEFAULT_WINDOW = BusinessWindow()


@dataclass(frozen=True)
class GateExpectations:
    """Anchors and limits of the quality gate.

    The defaults are the figures of the full 100,150,807-row production log;
    pass your own anchors for any other dataset.
    """

    raw_rows: int = 100_150_807
    raw_users: int = 987_994
    detail_rows: int = 100_095_182
    buy_events: int = 2_015_839
    buy_users: int = 672_404
    raw_bad_ts_limit: int = 500
    cleaning_loss_limit: float = 0.05
    window: BusinessWindow = DEFAULT_WINDOW
