"""Scalar column helpers: local day, strict number parsing, white-space
stripping, behaviour membership and percentage text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.config import KNOWN_BEHAVIORS, SECONDS_PER_DAY, TS_MAX, TS_MIN

# White space removed around a line: the characters Python's str.strip() removes
# (tab, LF, VT, FF, CR, the four ASCII separators, space, NEL, NBSP and the Unicode
# space separators), written as a Java regex class. A byte-order mark and the
# zero-width space are not white space.
WS_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# The same characters as a plain string, for a character-set trim.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# A number field: optional sign and ASCII digits, white space around allowed.
_INT_RE = f"^{WS_CLASS}*[+-]?[0-9]+{WS_CLASS}*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (see WS_CLASS); NULL stays NULL.
    A character-set trim, linear in the white space it removes."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def parse_long(c: str | Column) -> Column:
    """Text to a 64-bit integer when it is an optional sign and ASCII digits with
    optional surrounding white space; anything else (empty, 1_000, 1.5e9,
    full-width digits, overflow) is NULL. Never raises."""
    text = _col(c)
    return F.when(text.rlike(_INT_RE), strip_ws(text).try_cast("bigint"))


def usable_ts(ts: str | Column = "ts") -> Column:
    """True when ts is a second whose local date lies in years 1..9999."""
    return _col(ts).between(TS_MIN, TS_MAX)


def local_day(ts: str | Column = "ts", offset_s: int = 28800) -> Column:
    """Calendar day of Unix seconds at a fixed offset from UTC, as a DATE.

    Pure integer arithmetic, so it ignores the session time zone and floors
    negative seconds correctly. NULL when ts is NULL or not usable."""
    t = _col(ts)
    shifted = t + F.lit(offset_s)
    days = ((shifted - F.pmod(shifted, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.when(usable_ts(t), F.date_from_unix_date(days))


def is_known_behavior(c: str | Column = "behavior", allowed: Sequence[str] = KNOWN_BEHAVIORS) -> Column:
    """Exact, case-sensitive membership; NULL behaves as not known in filters."""
    return _col(c).isin(list(allowed))


def percent_text(part: str | Column, whole: str | Column, places: int = 4) -> Column:
    """100 * part / whole of two counts, rounded half up to `places` decimals, with
    a percent sign (23 of 640 -> '3.5938%'). Whole-number arithmetic, so ties are
    exact. NULL when either count is NULL or whole is not positive."""
    p, w = _col(part).cast("decimal(20,0)"), _col(whole).cast("decimal(20,0)")
    steps = 10 ** (places + 2)
    # twice the count of steps, and one half up, in whole numbers
    rounded = F.call_function("div", F.abs(p) * F.lit(2 * steps).cast("decimal(10,0)") + w, w * F.lit(2).cast("decimal(1,0)"))
    text = (rounded.cast("decimal(20,0)") * F.lit(f"{10 ** -places:.{places}f}").cast(f"decimal({places},{places})")).cast("string")
    return F.when(w > 0, F.concat(F.when((p < 0) & (rounded > 0), F.lit("-")).otherwise(F.lit("")), text, F.lit("%")))


def eq_null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition matching NULL to NULL on every column. Spark plans it as
    an equi-join, so it hashes or sorts like an ordinary key."""
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(right[c])
        cond = part if cond is None else cond & part
    return cond
