"""Reconciliation: compare the same figures from two derivations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _full_join(left: DataFrame, right: DataFrame, keys: Sequence[str], lcol: str, rcol: str) -> DataFrame:
    """Full outer join on null-safe keys: keys (from either side), lcol, rcol."""
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], lcol)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], rcol)
    cond = None
    for k in keys:
        part = l[f"_l_{k}"].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    joined = l.join(r, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, lcol, rcol)


def reconcile(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    metric: str,
    left_name: str,
    right_name: str,
    fill_zero: bool = False,
) -> DataFrame:
    """One figure per key from two tables: one row per key present on either
    side with both values and diff = left - right. Absent sides are NULL, or
    0 with fill_zero; diff treats absence as 0."""
    joined = _full_join(
        left.withColumnRenamed(metric, left_name), right.withColumnRenamed(metric, right_name),
        keys, left_name, right_name,
    )
    lv, rv = F.col(left_name), F.col(right_name)
    if fill_zero:
        lv, rv = F.coalesce(lv, F.lit(0)), F.coalesce(rv, F.lit(0))
    diff = F.coalesce(F.col(left_name), F.lit(0)) - F.coalesce(F.col(right_name), F.lit(0))
    return joined.select(
        *keys,
        lv.cast("bigint").alias(left_name),
        rv.cast("bigint").alias(right_name),
        diff.cast("bigint").alias("diff"),
    )


def reconcile_metrics(left: DataFrame, right: DataFrame, keys: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Several figures at once: both tables are unpivoted to (keys, metric,
    value) and joined on keys and metric. One row per key and metric present
    on either side with left, right (NULL when absent) and diff = left -
    right, absence counting as 0."""

    def longform(df: DataFrame, side: str) -> DataFrame:
        cast = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in metrics])
        return cast.unpivot(list(keys), list(metrics), "metric", side)

    joined = _full_join(longform(left, "left"), longform(right, "right"), [*keys, "metric"], "left", "right")
    diff = F.coalesce(F.col("left"), F.lit(0.0)) - F.coalesce(F.col("right"), F.lit(0.0))
    return joined.withColumn("diff", diff)


def counts_by(df: DataFrame, keys: Sequence[str], name: str = "cnt") -> DataFrame:
    """Rows per key combination."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


# Cells that rows are dealt into; only their checksums are compared at first.
CHECKSUM_CELLS = 1 << 16


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The distinct rows that two tables with the same columns do not hold equally
    often: those columns, before_rows and after_rows. NULL equals NULL.

    Each side is summed into CHECKSUM_CELLS checksums by a hash of the row, so only a
    number for each cell moves. Rows are compared, and shuffled, only where checksums
    differ; tables that are equal move none. The list of such cells has CHECKSUM_CELLS
    rows at most, so it is broadcast."""
    columns = before.columns

    def dealt(side: DataFrame, sign: int) -> DataFrame:
        # hashes skip NULLs, so where they stand is hashed as well
        nulls = [F.col(name).isNull() for name in columns]
        rows = side.select(*columns).withColumn("_hash", F.xxhash64(*columns, *nulls)).withColumn("_sign", F.lit(sign))
        return rows.withColumn("_cell", F.pmod("_hash", F.lit(CHECKSUM_CELLS)))

    both = dealt(before, -1).unionByName(dealt(after, 1))
    checksum = F.sum(F.col("_hash").cast("decimal(20,0)") * F.col("_sign"))
    sums = both.groupBy("_cell").agg(F.sum("_sign").alias("n"), checksum.alias("checksum"))
    cells = sums.where("n != 0 or checksum != 0").select("_cell")
    compared = both.join(F.broadcast(cells), "_cell", "left_semi").groupBy(*columns)
    counts = compared.agg(F.count_if(F.col("_sign") == -1).alias("before_rows"), F.count_if(F.col("_sign") == 1).alias("after_rows"))
    return counts.where("before_rows != after_rows")
