"""The day-partitioned detail table, the raw table declaration and marts.

The detail table is a catalog table in a database whose folder sits in shared
storage. A write puts its days in a new folder first, and only then points the
catalog's days at it. A stop at any moment leaves each day as it was or as it will
be, so a rerun gives the table of an undisturbed run. Superseded folders stay until
the table is dropped. Marts are written the same way."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shoplog.config import DEFAULT_WINDOW, DETAIL_COLUMNS, EVENT_SCHEMA
from shoplog.operators.lines import parse_csv_records


def register_raw_table(spark: SparkSession, db: str, table: str, path: str, fmt: str = "csv") -> str:
    """Declare the raw table (and its database) over landed files, each only if
    absent. Over CSV files the table holds whole lines, which read_raw_table
    parses as read_events_csv does."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    name = f"{db}.{table}"
    if fmt == "csv":
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (value string) USING text OPTIONS (lineSep '\\n') LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING {fmt} LOCATION '{path}'")
    spark.catalog.refreshTable(name)  # the files may have been landed anew
    return name


def read_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """The raw table as typed events. No row fails the read."""
    df = spark.table(name)
    if "value" in df.columns:
        return parse_csv_records(df)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in EVENT_SCHEMA.fields])


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a catalog table (one metadata row)."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == "Location").collect()
    if not rows:
        raise ValueError(f"{table} has no storage location")
    return rows[0]["data_type"]


def create_detail_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Create (or replace) the detail table holding `rows`, partitioned by dt."""
    write_detail(spark, rows, table, mode="full")


def _stored_days(spark: SparkSession, table: str) -> list[str]:
    """The table's days, as the catalog lists them."""
    return [row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()]


def write_detail(spark: SparkSession, rows: DataFrame, table: str, mode: str = "dynamic") -> None:
    """Write detail rows into `table`, partitioned by dt.

    mode="dynamic" replaces only the days present in `rows` and keeps every
    other day as it was; mode="full" replaces the whole table, so no earlier
    day survives. Rows are rebalanced on dt, so each day is written by as many
    tasks as its size needs rather than by one."""
    if mode not in ("full", "dynamic"):
        raise ValueError(f"unknown mode {mode!r}")
    write_days(spark, _layout(rows), table, mode)


def write_days(spark: SparkSession, rows: DataFrame, table: str, mode: str = "dynamic") -> None:
    """write_detail() for any rows with a column dt: creates the table if it is absent,
    writes the days to a new folder, and then points the table's days at them."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != "dt")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, dt date) USING parquet PARTITIONED BY (dt)")
    # Readers of the table's folder skip names that begin with an underscore.
    folder = f"{table_location(spark, table)}/_days/{uuid.uuid4().hex}"
    written = Observation()
    rows.observe(written, F.collect_set("dt").alias("days")).write.partitionBy("dt").parquet(folder)
    days = sorted(day.isoformat() for day in written.get["days"])
    places = {day: f"PARTITION (dt = DATE'{day}')" for day in days}
    stored = set(_stored_days(spark, table))
    if added := [f"{places[day]} LOCATION '{folder}/dt={day}'" for day in days if day not in stored]:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
    for day in days:
        if day in stored:
            spark.sql(f"ALTER TABLE {table} {places[day]} SET LOCATION '{folder}/dt={day}'")
    if mode == "full":
        _drop_days(spark, table, sorted(stored - set(days)))
    spark.catalog.refreshTable(table)


def _drop_days(spark: SparkSession, table: str, days: list[str]) -> None:
    if days:
        specs = ", ".join(f"PARTITION (dt = DATE'{day}')" for day in days)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def _layout(rows: DataFrame) -> DataFrame:
    return rows.select(*DETAIL_COLUMNS).hint("rebalance", "dt")


def read_detail(
    spark: SparkSession,
    source: str,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
) -> DataFrame:
    """Detail rows with first <= dt <= last (either bound optional). `source`
    is a catalog table or a Parquet path. On the partitioned table the dt
    filter prunes partitions; on a plain file it is a pushed filter."""
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    if first is not None:
        df = df.where(F.col("dt") >= F.lit(first))
    if last is not None:
        df = df.where(F.col("dt") <= F.lit(last))
    return df.select(*DETAIL_COLUMNS)


def drop_partitions(
    spark: SparkSession,
    table: str,
    first: _dt.date = DEFAULT_WINDOW.first_day,
    last: _dt.date = DEFAULT_WINDOW.last_day,
) -> list[str]:
    """Drop every day of `table` outside first..last; returns the days dropped.
    Dropping an absent day is not an error, so a second call changes nothing.
    Only the partition list (one row per day) reaches the driver."""
    stale = [day for day in _stored_days(spark, table) if not first <= _dt.date.fromisoformat(day) <= last]
    _drop_days(spark, table, stale)
    spark.catalog.refreshTable(table)
    return stale


def save_mart(df: DataFrame, table: str, mode: str = "overwrite") -> None:
    """Store a result as a table. mode="ignore" creates it only when absent and
    otherwise leaves the stored rows untouched; "overwrite" replaces it. A table with
    the same columns stays readable throughout; one with others is made anew."""
    if mode not in ("overwrite", "ignore"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if mode == "ignore" and exists:
        return
    db, _, name = table.rpartition(".")
    database = spark.catalog.getDatabase(db or spark.catalog.currentDatabase())
    folder = f"{database.locationUri}/_marts/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    if exists and _columns(spark.table(table)) == _columns(df):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{folder}'")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema.fields]


def _busy_hours(rows: DataFrame, most_rows: int) -> DataFrame:
    """The hours of users with more than most_rows rows: user_id, hour and part. Parts
    count from 0 over all these users; each holds whole hours of one user, about
    most_rows rows, and later hours have higher parts."""
    by_hour = rows.groupBy("user_id", F.floor(F.col("ts") / 3600).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    busy = by_hour.groupBy("user_id").agg(F.sum("n").alias("total")).where(F.col("total") > most_rows).select(F.col("user_id").alias("busy_id"))
    hours = by_hour.join(F.broadcast(busy), F.col("user_id").eqNullSafe(F.col("busy_id")), "left_semi")
    until = F.sum("n").over(Window.partitionBy("user_id").orderBy("hour"))
    cut = hours.withColumn("slice", F.floor((until - F.col("n")) / most_rows))
    part = F.dense_rank().over(Window.orderBy("user_id", "slice")) - 1  # a few hours of a few users
    return cut.select("user_id", "hour", part.alias("part"))


def write_detail_by_user(rows: DataFrame, table: str, buckets: int, most_rows: int = 2_000_000) -> None:
    """Save detail rows in files by user, each user's rows in order of time, replacing
    an earlier table. Spark then groups, joins and windows by user_id without moving
    the rows. `buckets` files of a few hundred megabytes each suit most clusters.

    A user with more than most_rows rows, as a crawler may have, is too much for one
    task to sort. Such a user has files of their own, numbered in order of time."""
    spark = rows.sparkSession
    db, _, name = table.rpartition(".")
    database = spark.catalog.getDatabase(db or spark.catalog.currentDatabase())
    found = _busy_hours(rows, most_rows).collect()
    parts = max((row.part + 1 for row in found), default=0)
    hours = spark.createDataFrame(found, "busy_id bigint, hour bigint, part int")
    same_hour = F.col("user_id").eqNullSafe(F.col("busy_id")) & F.floor(F.col("ts") / 3600).eqNullSafe(F.col("hour"))
    file = F.coalesce(F.col("part") + buckets, F.pmod(F.hash("user_id"), F.lit(buckets)))
    laid_out = rows.join(F.broadcast(hours), same_hour, "left").repartitionById(buckets + parts, file).select(*DETAIL_COLUMNS)
    writer = laid_out.write.bucketBy(buckets, "user_id").sortBy("user_id", "ts").format("parquet")
    folder = f"{database.locationUri}/_marts/{name}-{uuid.uuid4().hex}"
    writer.mode("overwrite").option("path", folder).saveAsTable(table)


def append_detail(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Append detail rows to `table`. New days are registered before any file is
    written, so after a stop a reader sees whatever was committed."""
    days = {row["dt"].isoformat() for row in rows.select("dt").distinct().collect()}
    for day in sorted(days - set(_stored_days(spark, table))):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (dt = DATE'{day}')")
    _layout(rows).write.mode("append").insertInto(table)
    spark.catalog.refreshTable(table)
