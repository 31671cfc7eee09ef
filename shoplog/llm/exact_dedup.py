"""Exact deduplication by progressive refinement: rows are grouped by length and
a hash of their first characters, and only where such a group has several rows do
the hashes of whole texts take part in the search for copies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.text import WHITE_SPACE, join_groups

PREFIX = 64


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def start_of(plain: Column) -> Column:
    """A key of length and first characters, which copies share."""
    return F.xxhash64(F.length(plain), F.substring(plain, 1, PREFIX))


def copy_groups(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts held by several rows: text_sha256, keep_id (the smallest id, NULL
    only if there is no other), group_size, and keep_rows (rows with that id)."""
    plain = docs.select(F.col(id).alias("id"), normalised(F.col(text)).alias("plain"))
    keyed = plain.select(
        "id",
        start_of(F.col("plain")).alias("start"),
        F.sha2("plain", 256).alias("text_sha256"),
    )
    starts = keyed.groupBy("start").agg(F.count("*").alias("n")).where("n > 1").select("start")
    survivors = join_groups(keyed, starts.withColumn("shared", F.lit(True)), "start", "id").where("shared")
    by_id = survivors.groupBy("text_sha256", "id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("id").isNull().alias("none"), "id", "n"))
    groups = by_id.groupBy("text_sha256").agg(first.alias("first"), F.sum("n").alias("group_size")).where("group_size > 1")
    return groups.select("text_sha256", F.col("first.id").alias("keep_id"), "group_size", F.col("first.n").alias("keep_rows"))


def find_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: doc_id, keep_id, group_size, kept and
    text_sha256. Rows that repeat both id and text are one document and share its
    decision."""
    rows = docs.select(F.col(id).alias("doc_id"), F.sha2(normalised(F.col(text)), 256).alias("text_sha256"))
    joined = join_groups(rows, copy_groups(docs, id, text), "text_sha256", "doc_id")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one row for each text, the one with the smallest id. Where that id
    itself repeats, one of its rows stays. Only texts that share length and first
    characters with others are hashed whole."""
    started = docs.select(F.struct("*").alias("row"), start_of(normalised(F.col(text))).alias("start"))
    starts = started.groupBy("start").agg(F.count("*").alias("n")).where("n > 1").select("start")
    marked = join_groups(started, starts.withColumn("shared", F.lit(True)), "start", f"row.`{id}`")
    alone = marked.where("shared is null").select("row")
    hashed = marked.where("shared").select("row", F.sha2(normalised(F.col(f"row.`{text}`")), 256).alias("text_sha256"))
    row_id = F.col(f"row.`{id}`")
    first = F.min_by("row", F.struct(row_id.isNull(), row_id)).alias("row")
    return alone.unionByName(hashed.groupBy("text_sha256").agg(first).select("row")).select("row.*")
