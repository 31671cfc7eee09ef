"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from shoplog.functions.columns import (
    eq_null_safe_on,
    is_known_behavior,
    local_day,
    parse_long,
    percent_text,
    strip_ws,
    usable_ts,
)

__all__ = [
    "eq_null_safe_on",
    "is_known_behavior",
    "local_day",
    "parse_long",
    "percent_text",
    "strip_ws",
    "usable_ts",
]
