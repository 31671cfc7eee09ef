"""The prefix trie of conversations: which conversations begin alike, how far, and
what sharing those beginnings would save.

It is built as a burst trie. Containers hold whole conversations under a trie head.
A container with too many turns bursts: its head becomes a node, and what follows is
dealt into new containers by the next turn. Once all containers are small, each is
sorted and swept into nodes by one task; the few nodes above are summed from them."""

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplog.llm.text import join_groups
from shoplog.sources.workspace import new_run_dir

# Turns that a container may hold, unless one conversation alone has more.
CONTAINER_TURNS = 1 << 16
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
_ROOT = hashlib.md5(b"").digest()
_NOBODY = hashlib.sha256(b"").hexdigest()


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _path(turns: pa.Array) -> pa.Array:
    """The nodes from the root to the last turn. A node is named by a hash of its
    parent's name and its turn, so equal beginnings have equal names."""
    step = lambda node, turn: hashlib.md5(node + turn).digest()
    return pa.array([list(accumulate(row.as_py(), step, initial=_ROOT)) for row in turns], pa.list_(pa.binary()))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal `sequence` in sorted rows: its first conv_id,
    its length, and the SHA-256 of its conv_ids. Rows stream past, so a sequence
    may have any number of them."""
    names = ["sequence", "conv_id", "n", "ends_sha256"]
    current, first, n, digest = None, None, 0, None
    for batch in batches:
        done = []
        for sequence, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if sequence == current:
                n += 1
                digest.update(b",%d" % conv_id)
                continue
            if n:
                done.append((current, first, n, digest.hexdigest()))
            current, first, n, digest = sequence, conv_id, 1, hashlib.sha256(b"%d" % conv_id)
        if done:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), names)
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (current, first, n, digest.hexdigest())], names)


def distinct_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct conversation: nodes (root first), sizes (UTF-8 bytes
    of each node's text), and of those that are equal to it n, the smallest conv_id,
    and ends_sha256."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    listed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", turn.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("turn"),
    )
    silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
    whole = listed.unionByName(silent, allowMissingColumns=True).groupBy("conv_id")
    ordered = whole.agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spark = turns.sparkSession
    folder = new_run_dir(spark, "conversations")
    ordered.select(
        "conv_id", _path("turns.id").alias("nodes"), F.concat(F.array(F.lit(0).cast("long")), "turns.size").alias("sizes")
    ).withColumn("sequence", F.element_at("nodes", -1)).write.parquet(folder)
    paths = spark.read.parquet(folder)
    sorted_ids = paths.select("sequence", "conv_id").repartition("sequence").sortWithinPartitions("sequence", "conv_id")
    ends = sorted_ids.mapInArrow(_digest_ends, "sequence binary, conv_id long, n long, ends_sha256 string")
    return paths.join(ends, ["sequence", "conv_id"]).drop("sequence")


def burst(distinct: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """distinct_conversations() with `taken`: how many nodes of its path lie above a
    conversation's container. A container bursts below the last node that all of its
    conversations share, so rounds grow with branchings, not with turns. Each round
    is written to the shared folder."""
    spark = distinct.sparkSession
    folder = new_run_dir(spark, "burst")
    waiting, settled, turn = distinct.withColumn("taken", F.lit(0)), [], 0
    while True:
        path = f"{folder}/{turn}"
        headed = waiting.withColumn("head", F.get("nodes", F.col("taken")))
        shared = F.size(F.array_intersect(F.min("nodes"), F.max("nodes")))
        held = F.sum(F.size("nodes") - F.col("taken"))
        oversized = headed.groupBy("head").agg(held.alias("held"), F.count("*").alias("paths"), shared.alias("below"))
        oversized = oversized.where((F.col("held") > container_turns) & (F.col("paths") > 1)).select("head", "below")
        dealt = join_groups(headed, oversized, "head", "conv_id")
        bursts = F.col("below").isNotNull()
        dealt.withColumn("taken", F.coalesce("below", "taken")).withColumn("bursts", bursts).drop("head", "below").write.parquet(path)
        rows = spark.read.parquet(path)
        # a conversation that ends at a node above all containers has no container
        goes_on = F.col("bursts") & (F.col("taken") < F.size("nodes"))
        settled.append(rows.where(~goes_on).drop("bursts"))
        waiting, turn = rows.where(goes_on).drop("bursts"), turn + 1
        if waiting.isEmpty():
            break
    result = settled[0]
    for part in settled[1:]:
        result = result.unionByName(part)
    return result


class _Node:
    __slots__ = ("name", "depth", "size", "parent", "conv_id", "n", "children", "leaves", "saved", "ends")

    def __init__(self, name, depth, size, parent):
        self.name, self.depth, self.size, self.parent = name, depth, size, parent
        self.conv_id, self.n, self.children, self.leaves, self.saved, self.ends = None, 0, 0, 0, 0, _NOBODY

    def add(self, conv_id: int, n: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n

    def close(self) -> None:
        """Called once all conversations below have been seen."""
        self.leaves = self.leaves or 1
        self.saved += (self.n - 1) * self.size
        if self.parent:
            self.parent.children += 1
            self.parent.leaves += self.leaves
            self.parent.saved += self.saved
            self.parent.add(self.conv_id, self.n)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers, from conversations sorted by container and path. The open
    path is a stack; a node closes when a conversation leaves it. `above` is given for
    the top node of a container only."""
    schema = pa.schema([(name, pa.int64()) for name in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")])
    schema = schema.append(pa.field("ends_sha256", pa.string())).append(pa.field("above", pa.list_(pa.binary())))
    stack: list[_Node] = []
    closed: list[_Node] = []
    above: list[bytes] = []

    def close_to(depth: int) -> None:
        while len(stack) > depth:
            node = stack.pop()
            node.close()
            closed.append(node)

    def nodes() -> pa.RecordBatch:
        rows = [
            (c.conv_id, c.depth, c.parent and c.parent.conv_id, c.n, c.children, c.leaves, c.saved, c.ends, None if c.parent else above)
            for c in closed
        ]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for row in batch.to_pylist():
            path, taken = row["nodes"], row["taken"]
            if stack and stack[0].name != path[taken]:
                close_to(0)
                yield nodes()
                closed.clear()
            above = path[:taken]
            kept = 0
            while kept < len(stack) and taken + kept < len(path) and stack[kept].name == path[taken + kept]:
                kept += 1
            close_to(kept)
            for depth in range(taken + kept, len(path)):
                stack.append(_Node(path[depth], depth, row["sizes"][depth], stack[-1] if stack else None))
            stack[-1].add(row["conv_id"], row["n"])
            stack[-1].ends = row["ends_sha256"]
    if stack:
        close_to(0)
        yield nodes()


def prefix_trie(turns: DataFrame, conversations: DataFrame, container_turns: int = CONTAINER_TURNS) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    turns: conv_id, turn, role and text; NULL roles and texts count as empty, and
    turns with one number follow in order of a hash. conversations: conv_id of all,
    those without turns too. Rows without a conv_id belong to no conversation.

    A node is named by its smallest member (conv_id) and its depth in turns.
    parent_conv_id names its parent; n_convs counts its members, n_children its
    children, n_leaves the childless nodes in its subtree, itself included.
    saved_tokens sums over the subtree what is stored once instead of n_convs times,
    in UTF-8 bytes. ends_sha256 hashes the conv_ids of members that end there,
    ascending and comma-joined. Without conversations there is no node."""
    spark = turns.sparkSession
    folder = new_run_dir(spark, "trie")
    paths = burst(distinct_conversations(turns, conversations), container_turns)

    inside = paths.where(F.col("taken") < F.size("nodes")).repartition(F.get("nodes", F.col("taken")))
    inside = inside.sortWithinPartitions(F.get("nodes", F.col("taken")), "nodes")
    inside.mapInArrow(_sweep, f"{NODES}, above array<binary>").write.parquet(f"{folder}/containers")
    swept = spark.read.parquet(f"{folder}/containers")

    at_end = F.col("depth") + 1 == F.size("nodes")
    steps = paths.select("*", F.posexplode(F.slice("nodes", 1, F.col("taken"))).alias("depth", "node"))
    steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").cast("long").alias("depth"), F.sum("n").alias("n_convs"),
        F.max(F.get("sizes", F.col("depth"))).alias("size"), F.max(F.when(at_end, F.col("ends_sha256"))).alias("ends"),
        F.first(F.slice("nodes", 1, F.col("depth"))).alias("above"),
    ).write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads").withColumn("own", (F.col("n_convs") - 1) * F.col("size"))

    tops = swept.where("above is not null")
    parts = tops.select("above", "n_leaves", "saved_tokens").unionByName(
        heads.select("above", F.lit(0).cast("long").alias("n_leaves"), F.col("own").alias("saved_tokens"))
    )
    parts = parts.select("n_leaves", "saved_tokens", F.size("above").alias("deep"), F.posexplode("above").alias("at", "node"))
    below = parts.groupBy("node").agg(
        F.count_if(F.col("at") == F.col("deep") - 1).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
    )
    upper = heads.join(below, "node").select(
        "conv_id", "depth", "n_convs", "n_children", "n_leaves", (F.col("own") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends", F.lit(_NOBODY)).alias("ends_sha256"), "above",
    )
    parents = heads.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = tops.drop("parent_conv_id").unionByName(upper).withColumn("parent", F.try_element_at("above", F.lit(-1)))
    joined = join_groups(joined, parents, "parent", "conv_id")
    columns: list[str | Column] = [part.split()[0] for part in NODES.split(", ")]
    return swept.where("above is null").select(columns).unionByName(joined.select(columns))
