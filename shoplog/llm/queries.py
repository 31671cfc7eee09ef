"""The document operators applied to a folder of tables. Each function takes the
session and the folder, reads the whole `documents` table, and returns one row for
each document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.llm import (
    bpe, exact_dedup, language, mixing, near_dedup, quality_ledger, secret_scan, sharding, token_files, toxicity,
)
from shoplog.sources.workspace import new_run_dir

SHARDS = 24
TOXIC_SCORE = 0.7


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed part of all documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 24 shards by its id, and say where it would
    go with one shard more. size: UTF-8 bytes of the text and 8 of the id."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    tree = sharding.even_tree(SHARDS)
    placed = sharding.shard_documents(docs, tree, ["doc_id", "text_crc32", "size"])
    return placed.withColumn("grown_shard", sharding.shard_of(F.col("doc_id"), sharding.with_new_shard(tree)))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and keep those that pass the newest policy."""
    ledger = quality_ledger.judge(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes(quality_ledger.BASE_POLICY)).alias("base_failed"),
        quality_ledger.passes(quality_ledger.POLICIES["2"]).alias("kept"),
        "failures", "n_lines", "n_capitals",
    )


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are 85% alike."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), width=3, percent=85)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, with profiles learned from three
    quarters of those whose language is known."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(profiles)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents whose texts differ in white space at most."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every document's credentials and list where they stand, as
    kind:start:end."""
    found = secret_scan.secrets_in("text")["found"]
    docs = read_table(spark, tables_dir, "documents").select("doc_id", found.alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "named")
    return docs.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), count("named"),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's toxicity, with a model learned from two thirds of
    the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    machine = toxicity.learn(docs, labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(machine)("text")["score"].alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all sources to their target weights, and write the mix in training order:
    the words that it takes from every document, and the document's positions in
    time and places in that order."""
    folder = new_run_dir(spark, "mixed-sources")
    mixing.plan_mix(read_table(spark, tables_dir, "documents"), carry="doc_id").write.parquet(f"{folder}/plan")
    # Where its plan is stored tells a document from others with the same id.
    stored = F.struct("_metadata.file_name", "_metadata.row_index")
    plan = spark.read.parquet(f"{folder}/plan").withColumn("row", F.struct("row.doc_id", stored.alias("stored")))
    mixing.in_training_order(plan).write.parquet(f"{folder}/mix")
    mix = mixing.with_places(spark.read.parquet(f"{folder}/mix"))
    found = mix.groupBy("stored").agg(F.count("*").alias("times"), F.sort_array(F.collect_list("place")).alias("places"))
    return plan.join(found, F.col("row.stored") == found["stored"], "left").select(
        "row.doc_id", "size", "source_size", "target",
        (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"), "positions",
        F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
    )


def write_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, and read back where each
    document lies."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), folder)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with a word-based vocabulary, and decode it again."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", bpe.encode_and_decode(bpe.common_words(docs))("text").alias("t"))
    return encoded.select(
        "doc_id", (F.octet_length("t.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("t.ids", 256).alias("ids_sha256"), F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
