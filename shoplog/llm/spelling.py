"""Grouping spelling variants: words that one inserted, deleted or replaced letter
tells apart, found by walking a trie with one edit to spare.

The trie is a table of edges. A walk is a row (word, position, node): it stands at a
node whose path it has read up to the position, with one edit behind it. All walks of
a level join the edges at once, until none is left; one that reaches a word's end with
its own has found a neighbour.

Near its root a trie branches so much that walks with an edit would go everywhere.
Hence an edit is made only in the second half of a word; the first half is the second
one of the reversed word, which has a trie of its own in the same table. Edges run from
one branching to the next, so levels grow with branchings and not with letters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.sources.workspace import new_run_dir

MIN_LENGTH, MIN_COUNT = 7, 2
# How many times as frequent a word's form must be.
FORM_RATIO = 10


def _trie(words: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The branchings that words pass in their second half, and the edges between them.

    stops: word, read (the word as its trie reads it), at and node. edges: node, label
    (the letters of the edge; none where a word ends at the node), letter (its first),
    next (the node it leads to) and, where it leads to a word's end instead, target and
    target_n (that word)."""
    spark = words.sparkSession
    way = lambda back, read: F.struct(F.lit(back).alias("back"), read.alias("read"))
    ways = words.select("word", "n", F.explode(F.array(way(False, F.col("word")), way(True, F.reverse("word")))).alias("way"))
    # a long word would be repeated for each of its prefixes, so its hash stands for it
    named = F.when(F.length("read") <= 40, F.col("read")).otherwise(F.sha2("read", 256))
    read = ways.select("word", "n", "way.*").withColumn("key", F.concat(F.when(F.col("back"), "<").otherwise(">"), named))
    half = F.floor((F.length("read") + F.col("back").cast("int")) / 2).cast("int")
    prefixes = read.select("key", "back", "read", F.explode(F.sequence(half, F.length("read"))).alias("at"))
    letter = F.substring("read", F.col("at") + 1, F.lit(1))
    node = F.xxhash64("back", F.substring("read", F.lit(1), F.col("at")))
    prefixes.select("key", "at", node.alias("node"), letter.alias("letter")).write.parquet(f"{folder}/prefixes")
    prefixes = spark.read.parquet(f"{folder}/prefixes")

    branchings = prefixes.groupBy("node").agg(F.min("letter").alias("a"), F.max("letter").alias("b")).where("a != b")
    passed = prefixes.join(branchings.select("node"), "node").groupBy("key")
    paths = passed.agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("path"))
    read.join(paths, "key").select("word", "n", "read", "path").write.parquet(f"{folder}/paths")
    steps = spark.read.parquet(f"{folder}/paths").select("*", F.posexplode("path").alias("i", "stop"))
    steps = steps.withColumn("next", F.get("path", F.col("i") + 1))

    ends = F.col("next").isNull()
    until = F.coalesce("next.at", F.length("read"))
    edges = steps.select(
        "stop.node", F.substring("read", F.col("stop.at") + 1, until - F.col("stop.at")).alias("label"), F.col("next.node").alias("next"),
        F.when(ends, F.col("word")).alias("target"), F.when(ends, F.col("n")).alias("target_n"),
    ).distinct()
    return steps.select("word", "read", "stop.at", "stop.node"), edges.withColumn("letter", F.substring("label", 1, 1))


def neighbours(words: DataFrame) -> DataFrame:
    """word, near and near_n for each two distinct words one edit apart, in both orders.
    words: word and n, one row each."""
    spark = words.sparkSession
    folder = new_run_dir(spark, "spelling")
    stops, edges = _trie(words, folder)
    edges.write.parquet(f"{folder}/edges")
    edges = spark.read.parquet(f"{folder}/edges")

    def reads(start: Column, label: Column) -> Column:
        return F.substring("read", start + 1, F.length(label)) == label

    # The edit: a walk leaves its word's own path for an edge with another letter. It
    # replaces its own letter by that one, or skips its own.
    at, label = F.col("at"), F.col("label")
    own = F.substring("read", at + 1, F.lit(1))
    replaced = F.when((label != "") & reads(at + 1, F.substring(label, F.lit(2), F.length(label))), at + F.length(label))
    skipped = F.when(reads(at + 1, label), at + 1 + F.length(label))
    left = stops.join(edges, "node").where((own != F.col("letter")) & (own != ""))
    moved = left.withColumn("at", F.explode(F.array_compact(F.array(replaced, skipped))))
    level = 0
    while True:
        # a walk ends with its edge's word only if it has read all of its own
        arrived = F.col("next").isNotNull() | (F.col("at") == F.length("read"))
        moved.where(arrived).select("word", "read", "at", F.col("next").alias("node"), "target", "target_n").write.parquet(f"{folder}/walks/level={level}")
        walks = spark.read.parquet(f"{folder}/walks/level={level}").where("node is not null").drop("target", "target_n")
        if walks.isEmpty():
            break
        walks = walks.withColumn("letter", F.substring("read", at + 1, F.lit(1)))
        moved = walks.join(edges, ["node", "letter"]).where(reads(at, label)).withColumn("at", at + F.length(label))
        level += 1

    # Nodes are named by hashes, so what was found is compared once more.
    found = spark.read.parquet(f"{folder}/walks").where("target is not null").select("word", F.col("target").alias("near"), F.col("target_n").alias("near_n"))
    found = found.where(F.levenshtein("word", "near", 1) == 1)
    # skipping a letter finds the shorter word from the longer one only
    skips = found.where(F.length("near") < F.length("word"))
    back = skips.select(F.col("near").alias("word"), F.col("word").alias("near")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return found.unionByName(back).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last of the forms that lead on from word. forms: word and
    form. Each round doubles the steps taken."""
    spark = forms.sparkSession
    folder, turn = new_run_dir(spark, "roots"), 0
    roots = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("goes_on"))
    while True:
        roots.write.parquet(f"{folder}/{turn}")
        roots = spark.read.parquet(f"{folder}/{turn}")
        if roots.where("goes_on").isEmpty():
            return roots.drop("goes_on")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.drop("goes_on").join(further, "root", "left")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("goes_on"))
        turn += 1


def spelling_variants(counts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO) -> DataFrame:
    """One row for each word of min_length letters or more that occurs min_count times
    or more: word, form, root, n, n_near and form_n.

    counts: word and n, in any number of rows for a word; rows without a word are left
    out. n_near counts the words one edit apart. form is the most frequent of them (of
    equals the first in code-point order) if it occurs `ratio` times as often as the
    word, which must be more than once, else NULL. root follows forms to the last one;
    without a form it is the word itself."""
    spark = counts.sparkSession
    folder = new_run_dir(spark, "words")
    total = counts.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    total.where((F.col("n") >= min_count) & (F.length("word") >= min_length)).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    chosen = -F.col("best.minus_n") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.minus_n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    rooted = forms.join(_roots(forms.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
