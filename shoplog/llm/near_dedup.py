"""Near-duplicates by circulant MinHash, confirmed on full shingle sets.

MinHash needs many permutations of all shingles. Here two make the whole
signature: the first scatters the shingles over a circle of 2^32 places, the
second ranks the places, shifted by one place for each coordinate. Documents that
agree on a band of coordinates become candidates, and exact comparison of their
sets decides."""

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.components import components
from shoplog.llm.text import join_groups, per_text, shingle_set
from shoplog.sources.workspace import new_run_dir

# How often two sets that are just alike enough may share no band.
MISS_RATE = 1e-6
# Longer bands make fewer false candidates, but need a longer signature.
MAX_ROWS, MAX_COORDINATES = 5, 512
# Shingles and documents that one task compares with as many others.
BLOCK_SHINGLES, BLOCK_DOCS = 1_000_000, 1_000
# Shingles that enter a comparison at once.
_WIDTH = 4096


def _rank(places: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one mixing of 32-bit numbers."""
    places ^= places >> np.uint32(16)
    places *= np.uint32(0x85EBCA6B)
    places ^= places >> np.uint32(13)
    places *= np.uint32(0xC2B2AE35)
    places ^= places >> np.uint32(16)
    return places


def banding(percent: int) -> tuple[int, int]:
    """Bands, and coordinates in each, with which two sets that have `percent` in
    common share no band at MISS_RATE at most. The bands are as long as
    MAX_COORDINATES allows."""
    for rows in range(MAX_ROWS, 0, -1):
        agree = min((percent / 100) ** rows, 1 - MISS_RATE)
        bands = math.ceil(math.log(MISS_RATE) / math.log1p(-agree))
        if bands * rows <= MAX_COORDINATES:
            break
    return bands, rows


def signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """The least rank of any shingle's place, for each shift of the circle."""
    shifts = np.arange(length, dtype=np.uint32)[:, None]
    # the shingles are hashes, so half of one is its place on the circle
    places = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = (places[i : i + 512] for i in range(0, len(places), 512))
    return np.minimum.reduce([_rank(part[None, :] - shifts).min(1) for part in parts])


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> list[int]:
    """One 64-bit key for each band of the signature."""
    parts = signature(shingles, bands * rows).reshape(bands, rows)
    return [xxhash.xxh3_64_intdigest(part.tobytes(), seed=i) - (1 << 63) for i, part in enumerate(parts)]


def fingerprint(width: int, percent: int):
    """Column function: the size of a text's shingle set, a key that equal sets
    share, and the band keys. Texts without words have neither key."""
    bands, rows = banding(percent)

    def of_text(text: str) -> tuple:
        shingles = shingle_set(text, width)
        if not len(shingles):
            return 0, None, None
        return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), band_keys(shingles, bands, rows)

    return per_text("n_shingles long, set_key binary, bands array<long>", lambda: of_text)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Whether each two sets have at least `percent` of their union in common."""
    sizes = np.array(list(map(len, sets)))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    place = (np.cumsum(shared) - 1)[number]
    common = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(np.where(shared[number], place, np.iinfo(np.int64).max), kind="stable")[: int(shared[number].sum())]
    owner, place = owner[order], place[order]
    for first in range(0, int(shared.sum()), _WIDTH):
        here = slice(*np.searchsorted(place, (first, first + _WIDTH)))
        holds = np.zeros((len(sets), _WIDTH), np.float32)
        holds[owner[here], place[here] - first] = 1
        common += holds @ holds.T
    near = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(near, True)
    return near


def _spanning_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Compare the documents of one group, or of some of its blocks. Returns links
    that connect what belongs together, one fewer than there are documents at most."""
    ids = np.array(table["id"].to_pylist(), np.int64)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    texts = table["text"]
    near = linked([shingle_set(texts[int(i)].as_py(), width) for i in order], percent)
    root = np.arange(len(ids))
    while True:  # each takes the smallest root among those it is linked with
        least = np.where(near, root[None, :], len(ids)).min(1)
        least = least[least]
        if (least == root).all():
            break
        root = least
    inner = root != np.arange(len(ids))
    return pa.table({"a": ids[inner], "b": ids[root[inner]]})


def _deal(members: DataFrame, count: str, number: str) -> DataFrame:
    """Deal the documents of each component into blocks that fit a task. Adds how many
    the component has, and the document's own."""
    blocks = F.greatest(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCS)).cast("int")
    sizes = members.groupBy("component").agg(blocks.alias(count))
    return members.join(sizes, "component").withColumn(number, F.pmod(F.xxhash64("id"), F.col(count)).cast("int"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of `width`-word shingles have at least
    `percent` of their union in common. component_id is the smallest id that links
    lead to, and kept marks the document with that id. Texts without words are
    linked with nothing. Rows with one id count as one document; rows without an id
    are linked with nothing and kept.

    Equal sets are compared once. Candidates that share a band are joined through
    the band's smallest id, which makes groups that no link leaves. A group's texts
    meet in one task, or if it is large in blocks, each joined by the group's first
    document. Only those that this leaves apart from it then meet all blocks, so a group
    of near-copies moves each text about once, however large it is."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    source = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    source.select("id", fingerprint(width, percent)("text").alias("f")).select("id", "f.*").write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")

    usable = prints.where("id is not null and set_key is not null")
    equal = usable.groupBy("set_key").agg(F.min("id").alias("head"), F.count("*").alias("n"))
    heads = usable.join(equal.select("set_key", F.col("head").alias("id")), ["set_key", "id"])
    bands = heads.select("id", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub != last")
    candidates = components(bands.join(hubs, "band").select(F.col("id").alias("a"), F.col("hub").alias("b")))

    members = candidates.select("component", F.col("node").alias("id"))
    members = members.unionByName(members.select("component", F.col("component").alias("id")).distinct())
    sized = members.join(heads.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    dealt = _deal(sized, "blocks", "block")
    dealt.write.parquet(f"{folder}/groups")
    dealt = spark.read.parquet(f"{folder}/groups")

    def compare(tasks: DataFrame, name: str) -> DataFrame:
        """Links between the documents of each task; tasks: component, id, block and turn."""
        texts = source.where("text is not null").join(tasks, "id").groupBy("component", "block", "turn")
        texts.applyInArrow(lambda table: _spanning_links(table, width, percent), "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    first = F.col("id") == F.col("component")
    everywhere = F.explode(F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block")))
    found = components(compare(dealt.select("component", "id", everywhere.alias("block"), F.lit(0).alias("turn")), "links"))

    # Who is linked with the first document needs no other link to those who are, too.
    reached = found.select(F.col("node").alias("id"), F.col("component").alias("reached"))
    apart = dealt.where("blocks > 1").join(reached, "id", "left").where(F.coalesce("reached", "id") != F.col("component"))
    apart = _deal(apart.select("component", "id", "n_shingles", "blocks"), "turns", "turn")
    apart.write.parquet(f"{folder}/apart")
    apart = spark.read.parquet(f"{folder}/apart")
    if not apart.isEmpty():
        queries = apart.select("component", "id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "turn")
        others = dealt.join(apart.select("component", "turns").distinct(), "component")
        others = others.select("component", "id", "block", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
        further = compare(queries.unionByName(others).distinct(), "further")
        found = components(further.unionByName(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    found = found.withColumnRenamed("node", "head")

    # a set of one document, linked with nothing, needs no label
    labels = equal.join(found, "head", "left").where("n > 1 or component is not null")
    labels = labels.select("set_key", F.coalesce("component", "head").alias("component"))
    labelled = join_groups(prints.drop("bands"), labels, "set_key", "id")
    component = F.coalesce("component", "id")
    return labelled.select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )
