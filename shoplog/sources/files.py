"""Landed text files, headerless CSV and plain-text exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplog.operators.lines import parse_csv_records

_BOM = "\ufeff"
# Raw zone layout: one folder per source file, and a manifest beside the lines.
_LINES = "lines"
_MANIFEST = "manifest"


def land_raw(lines: DataFrame, zone: str) -> None:
    """Copy landed lines into the raw zone: one text file per src_file with its
    lines in line_no order, replacing that source's earlier copy only.

    Each source is written by one task (a file is one object), sorted within
    the task, so nothing is gathered beyond one file's lines. A manifest
    records per source its line count and whether the file opens with a
    byte-order mark: Hadoop's line reader drops that mark, and the manifest
    lets read_landed_lines return the lines byte for byte."""
    ordered = lines.select("src_file", "line_no", "value").repartition("src_file").sortWithinPartitions(
        "src_file", "line_no"
    )
    (
        ordered.select("src_file", "value")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("lineSep", "\n")
        .partitionBy("src_file")
        .text(f"{zone}/{_LINES}")
    )
    manifest = lines.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min_by(F.col("value").startswith(_BOM), F.col("line_no")).alias("opens_with_bom"),
    )
    (
        manifest.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("src_file")
        .parquet(f"{zone}/{_MANIFEST}")
    )


def read_landed_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Read the raw zone back as (src_file, line_no, value).

    Files are split across tasks as usual. A line's number is the count of
    lines in the file's earlier blocks plus its position in its block. The
    block table has one row per file block (input size / split size), keyed
    by two longs (hashed path, block start) so that it stays small. A file scan's partitions and row order are fixed by the files,
    so the monotonic ids agree between the two uses of the scan."""
    raw = (
        spark.read.option("lineSep", "\n")
        .schema("value string, src_file string")  # a name that looks like a number or day stays as it is
        .text(f"{zone}/{_LINES}")
        .select(
            "src_file",
            "value",
            F.xxhash64(F.col("_metadata.file_path")).alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    blocks = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["_file", "_block"])
    line_no = (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    manifest = spark.read.schema("opens_with_bom boolean, src_file string").parquet(f"{zone}/{_MANIFEST}").select("src_file", "opens_with_bom")
    with_no = numbered.select("src_file", line_no.alias("line_no"), "value").join(
        manifest, "src_file", "left"
    )
    restored = F.when(
        (F.col("line_no") == 1) & F.coalesce(F.col("opens_with_bom"), F.lit(False)),
        F.concat(F.lit(_BOM), F.col("value")),
    ).otherwise(F.col("value"))
    return with_no.select("src_file", "line_no", restored.alias("value"))


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless five-column event CSV. LF alone ends a line, and a
    byte-order mark opening a file is dropped; parse_csv_records tells how a line is
    read. No line fails the read."""
    return parse_csv_records(spark.read.option("lineSep", "\n").text(path))


def write_tsv(df: DataFrame, path: str, sort_by: Sequence[str] | None = None, single_file: bool = False) -> None:
    """Export headerless tab-separated text, overwriting `path`. With sort_by
    the part files are globally ordered; single_file is for small results
    (a few thousand rows) only."""
    if single_file:
        out = df.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    else:
        out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").option("sep", "\t").option("header", "false").option(
        "dateFormat", "yyyy-MM-dd"
    ).csv(path)


def write_json(df: DataFrame, path: str, sort_by: Sequence[str] | None = None, single_file: bool = True) -> None:
    """Overwrite `path` with JSON lines; one sorted file for small results."""
    if single_file:
        out = df.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    else:
        out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(path)
