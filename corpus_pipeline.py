"""From raw documents to training text: toxic documents go, of copies and
near-copies one stays, sources are mixed to their target weights, and what
remains is encoded.

Each stage takes the session, the documents that its predecessor kept, and the
folder of tables; it returns documents. run() writes each stage's result to the
cluster's shared folder, so a lost executor costs one stage at most."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplog.llm import bpe, exact_dedup, mixing, near_dedup, toxicity
from shoplog.llm.queries import TOXIC_SCORE, read_table
from shoplog.sources.workspace import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model of all labelled documents finds toxic."""
    machine = toxicity.learn(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = docs.select(F.struct("*").alias("row"), toxicity.toxicity_score(machine)("text")["score"].alias("score"))
    return scored.where(F.col("score") < TOXIC_SCORE).select("row.*")


def remove_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those that differ in white space at most."""
    return exact_dedup.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80% alike."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for, in training order."""
    return mixing.in_training_order(mixing.plan_mix(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, the text that they decode to, and the document's
    place in training: Spark reads files in any order, so file_name and row_index
    say where the document was written. in_written_order() sorts by them."""
    try:
        file = docs.metadataColumn("_metadata")
        place = [file["file_name"].alias("file_name"), file["row_index"].alias("row_index")]
    except AnalysisException:  # not read from files, so the rows are still in order
        place = [F.lit("").alias("file_name"), F.monotonically_increasing_id().alias("row_index")]
    encoded = docs.select("doc_id", "source", *place, bpe.encode_and_decode(bpe.common_words(docs))("text").alias("t"))
    return encoded.select("doc_id", "source", "t.ids", "t.decoded", "file_name", "row_index")


def in_written_order(encoded: DataFrame) -> DataFrame:
    """Encoded documents in training order. Files are numbered with five digits or
    more, so a longer name is a later one."""
    return encoded.orderBy(F.length("file_name"), "file_name", "row_index")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the documents table of the folder. The result is in
    training order."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return in_written_order(docs)
