"""Landing round trips, CSV reading, the detail table's overwrite modes,
dropping stale days and saving marts only when absent."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shoplog.operators import metrics
from shoplog.sources import files, warehouse
from shoplog.sources.workspace import new_database

DETAIL_SCHEMA = "user_id bigint, item_id bigint, category_id bigint, behavior string, ts bigint, dt date"
LINES_SCHEMA = "src_file string, line_no bigint, value string"
A, B, C = dt.date(2017, 11, 26), dt.date(2017, 11, 27), dt.date(2017, 11, 22)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="shoplog-io-")


def test_landing_round_trip_is_byte_exact_and_replaces(spark):
    # Made-up landed lines with a byte-order mark, CR endings, blanks and repeats.
    lines = [
        ("a.csv", 1, "\ufeff1,2,3,pv,1511700000"),
        ("a.csv", 2, "1,2,3,pv,1511700000\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "  \t"),
        ("a.csv", 5, "1,2,3,pv,1511700000\r"),
        ("b.csv", 1, "x,\"1,2\",3,buy,5"),
    ]
    df = spark.createDataFrame(lines, LINES_SCHEMA)
    zone = os.path.join(scratch(), "zone")
    files.land_raw(df, zone)
    files.land_raw(df, zone)
    back = sorted(map(tuple, files.read_landed_lines(spark, zone).collect()))
    assert back == sorted(lines)
    files.land_raw(spark.createDataFrame([("b.csv", 1, "new")], LINES_SCHEMA), zone)
    back = sorted(map(tuple, files.read_landed_lines(spark, zone).collect()))
    assert back == sorted([r for r in lines if r[0] == "a.csv"] + [("b.csv", 1, "new")])


def test_read_csv_honours_quotes_and_skips_blank_lines(spark):
    lines = [
        ("a.csv", 1, "\ufeff1,2,3,pv,1511700000"),
        ("a.csv", 2, ""),
        ("a.csv", 3, "   "),
        ("a.csv", 4, '"4","5","6","cart","7"'),
        ("a.csv", 5, '8,"9,10",11,fav,12'),
        ("a.csv", 6, "13,14"),
        ("a.csv", 7, "15,16,17,buy,1.5e9,extra"),
    ]
    zone = os.path.join(scratch(), "zone")
    files.land_raw(spark.createDataFrame(lines, LINES_SCHEMA), zone)
    got = sorted(map(tuple, files.read_events_csv(spark, f"{zone}/lines").select(
        "user_id", "item_id", "category_id", "behavior", "ts").collect()), key=repr)
    assert got == sorted([
        (1, 2, 3, "pv", 1511700000), (4, 5, 6, "cart", 7), (8, None, 11, "fav", 12),
        (13, 14, None, None, None), (15, 16, 17, "buy", None),
    ], key=repr)


def test_raw_csv_table_parses_like_the_csv_reader(spark):
    lines = [("a.csv", 1, " 12 ,2,3,pv,1511700000"), ("a.csv", 2, "4,x,5,buy,1.5e9"), ("b.csv", 1, '"6","7","8","fav","9"')]
    zone = os.path.join(scratch(), "zone")
    files.land_raw(spark.createDataFrame(lines, LINES_SCHEMA), zone)
    db = new_database(spark, "io")
    name = warehouse.register_raw_table(spark, db, "raw_events", f"{zone}/lines", "csv")
    assert warehouse.register_raw_table(spark, db, "raw_events", f"{zone}/lines", "csv") == name
    table_rows = sorted(map(tuple, warehouse.read_raw_table(spark, name).collect()), key=repr)
    reader_rows = sorted(map(tuple, files.read_events_csv(spark, f"{zone}/lines").select(
        "user_id", "item_id", "category_id", "behavior", "ts").collect()), key=repr)
    assert table_rows == reader_rows
    assert (12, 2, 3, "pv", 1511700000) in table_rows and (4, None, 5, "buy", None) in table_rows


def detail_rows(spark, rows):
    return spark.createDataFrame(rows, DETAIL_SCHEMA)


def test_dynamic_keeps_other_days_full_removes_them(spark):
    db = new_database(spark, "io")
    t = f"{db}.detail"
    warehouse.write_detail(spark, detail_rows(spark, [(1, 1, 1, "pv", 1, A), (2, 1, 1, "pv", 2, B)]), t, "full")
    warehouse.write_detail(spark, detail_rows(spark, [(3, 1, 1, "pv", 3, B), (4, 1, 1, "pv", 4, C)]), t, "dynamic")
    assert sorted(r.user_id for r in warehouse.read_detail(spark, t).collect()) == [1, 3, 4]
    assert [r.user_id for r in warehouse.read_detail(spark, t, C, C).collect()] == [4]
    dropped = warehouse.drop_partitions(spark, t, A, B)
    assert dropped == [C.isoformat()]
    assert warehouse.drop_partitions(spark, t, A, B) == []
    assert sorted(r.user_id for r in warehouse.read_detail(spark, t).collect()) == [1, 3]
    warehouse.write_detail(spark, detail_rows(spark, [(5, 1, 1, "pv", 5, B)]), t, "full")
    assert [r.user_id for r in warehouse.read_detail(spark, t).collect()] == [5]


class Stopped(Exception):
    """Stands for a run that ends in the middle of a write."""


def stop_before(monkeypatch, spark, statement: str, write) -> None:
    """Run write() until it reaches a SQL statement that contains these words."""
    run_sql = type(spark).sql

    def sql(self, query, *args, **kwargs):
        if statement in query:
            raise Stopped
        return run_sql(self, query, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", sql)
        with pytest.raises(Stopped):
            write()


@pytest.mark.parametrize("statement", ["CREATE TABLE", "ADD IF NOT EXISTS PARTITION"])
def test_first_detail_write_can_be_repeated_after_a_stop(spark, monkeypatch, statement):
    t = f"{new_database(spark, 'io')}.detail"
    rows = detail_rows(spark, [(1, 1, 1, "pv", 1, A), (2, 1, 1, "pv", 2, B)])
    stop_before(monkeypatch, spark, statement, lambda: warehouse.write_detail(spark, rows, t, "full"))
    warehouse.write_detail(spark, rows, t, "full")
    assert sorted((r.user_id, r.dt) for r in warehouse.read_detail(spark, t).collect()) == [(1, A), (2, B)]


def test_later_detail_write_can_be_repeated_after_a_stop(spark, monkeypatch):
    t = f"{new_database(spark, 'io')}.detail"
    warehouse.write_detail(spark, detail_rows(spark, [(1, 1, 1, "pv", 1, A), (2, 1, 1, "pv", 2, B)]), t)
    rows = detail_rows(spark, [(3, 1, 1, "pv", 1, A), (4, 1, 1, "pv", 2, B), (5, 1, 1, "pv", 2, C)])
    stop_before(monkeypatch, spark, f"PARTITION (dt = DATE'{B}') SET LOCATION", lambda: warehouse.write_detail(spark, rows, t))
    spark.catalog.refreshTable(t)
    assert sorted(r.user_id for r in warehouse.read_detail(spark, t).collect()) == [2, 3, 5]  # each day old or new
    warehouse.write_detail(spark, rows, t)
    assert sorted(r.user_id for r in warehouse.read_detail(spark, t).collect()) == [3, 4, 5]


def test_mart_save_can_be_repeated_after_a_stop(spark, monkeypatch):
    t = f"{new_database(spark, 'io')}.m"
    old = metrics.funnel(detail_rows(spark, [(1, 1, 1, "pv", 1, A)]))
    new = metrics.funnel(detail_rows(spark, [(1, 1, 1, "buy", 1, A)]))
    stop_before(monkeypatch, spark, "CREATE TABLE", lambda: warehouse.save_mart(old, t, "ignore"))
    warehouse.save_mart(old, t, "ignore")
    stop_before(monkeypatch, spark, "SET LOCATION", lambda: warehouse.save_mart(new, t))
    assert [r.behavior for r in spark.table(t).collect()] == ["pv"]
    warehouse.save_mart(new, t)
    assert [r.behavior for r in spark.table(t).collect()] == ["buy"]


def test_mart_saved_only_when_absent(spark):
    db = new_database(spark, "io")
    first = metrics.funnel(detail_rows(spark, [(1, 1, 1, "pv", 1, A)]))
    second = metrics.funnel(detail_rows(spark, [(1, 1, 1, "buy", 1, A)]))
    warehouse.save_mart(first, f"{db}.m", "ignore")
    warehouse.save_mart(second, f"{db}.m", "ignore")
    assert [r.behavior for r in spark.table(f"{db}.m").collect()] == ["pv"]
    warehouse.save_mart(second, f"{db}.m", "overwrite")
    assert [r.behavior for r in spark.table(f"{db}.m").collect()] == ["buy"]


def test_line_numbers_survive_files_split_into_many_blocks(spark):
    lines = [("big.csv", i + 1, f"{i},{i * 7},{i % 5},pv,{1511700000 + i}") for i in range(400)]
    lines += [("small.csv", 1, "1,2,3,buy,1511700000")]
    zone = os.path.join(scratch(), "zone")
    files.land_raw(spark.createDataFrame(lines, LINES_SCHEMA), zone)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        back = files.read_landed_lines(spark, zone)
        assert back.rdd.getNumPartitions() > 5
        assert sorted(map(tuple, back.collect())) == sorted(lines)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_csv_records_by_quote_and_line_ending(spark):
    """Lines made up for the test, with quotes, CRs and white space in odd places."""
    lines = [
        '1,2,3,"a""b",4', '1,2,3,"a\\",5', "1,2,3,a\rb,6\r", "　　", "\r", '"7",8,9,"x,y",10,more',
        "1,2", '1,2,3,"open,4', "," * 30_000, '1,2,3,"' + '""' * 50_000 + '",11',
    ]
    zone = os.path.join(tempfile.mkdtemp(prefix="shoplog-csv-"), "zone")
    rows = [("odd.csv", i + 1, v) for i, v in enumerate(lines)]
    files.land_raw(spark.createDataFrame(rows, "src_file string, line_no bigint, value string"), zone)
    expected = [
        (1, 2, 3, 'a"b', 4), (1, 2, 3, "a\\", 5), (1, 2, 3, "a\rb", 6), (7, 8, 9, "x,y", 10),
        (1, 2, None, None, None), (1, 2, 3, "open,4", None), (None,) * 5, (1, 2, 3, '"' * 50_000, 11),
    ]
    name = warehouse.register_raw_table(spark, new_database(spark, "csv"), "raw_events", f"{zone}/lines", "csv")
    for events in (files.read_events_csv(spark, f"{zone}/lines"), warehouse.read_raw_table(spark, name)):
        assert sorted(map(tuple, events.collect()), key=repr) == sorted(expected, key=repr)
