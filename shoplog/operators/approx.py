"""Approximate distinct users and quantiles for dashboards that trade exactness
for one cheap pass: HyperLogLog++ sketches merge map-side, so no shuffle
carries one row per user."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the sketches: 1%, a fifth of a 5% tolerance.
DEFAULT_RSD = 0.01


def approx_daily_active_users(detail: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return detail.groupBy("dt").agg(F.approx_count_distinct("user_id", rsd).alias("dau_approx"))


def approx_category_users(detail: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return detail.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
    )


def approx_funnel_users(windowed: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return windowed.groupBy("behavior").agg(
        F.count(F.lit(1)).alias("cnt"),
        F.approx_count_distinct("user_id", rsd).alias("users_approx"),
    )


def approx_quantiles(values: DataFrame, column: str, qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """One row per q with a value whose rank is within n / accuracy of q * n
    (Greenwald-Khanna sketches, merged across partitions)."""
    arr = F.percentile_approx(column, list(qs), accuracy)
    picked = values.agg(arr.alias("_v"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    each = picked.select(F.posexplode("_v").alias("_i", "_value"))
    return each.select(
        F.element_at(qcol, F.col("_i") + 1).alias("q"), F.col("_value").cast("bigint").alias(column)
    )
