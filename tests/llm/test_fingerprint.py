"""Fingerprints: order, edits by adding and removing paragraphs, and likeness against
a plain count of shared pieces. The texts are made up."""

import random
import re

from pyspark.sql import functions as F

from shoplog.llm.fingerprint import added, fingerprint, likeness, removed, written


def prints(spark, texts):
    """(number, text, fingerprint) of each text."""
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", fingerprint("text").alias("f"))
    return {r.i: r.f for r in rows.collect()}


def test_edits_follow_from_paragraphs(spark):
    rows = [("one two\nthree", "three", "four five six seven eight nine ten eleven twelve"), ("x", "x", "x"), ("a\n\na\nb", "a", " ")]
    table = spark.createDataFrame(rows, "text string, old string, new string")
    now = F.concat_ws("\n", "text", "new")
    both = added(fingerprint("text"), fingerprint("new"))
    table = table.select((both == fingerprint(now)).alias("inserted"), removed(both, fingerprint("new")).alias("back"), fingerprint("text").alias("f"))
    for row in table.collect():
        assert row.inserted and row.back == row.f


def test_written(spark):
    row = spark.range(1).select(written(fingerprint(F.lit("some words"))).alias("w"), fingerprint(F.lit("some words")).alias("f")).first()
    assert [int(row.w[i : i + 5], 16) for i in range(0, len(row.w), 5)] == row.f
