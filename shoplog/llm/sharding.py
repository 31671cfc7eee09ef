"""Sharding by a hierarchical weighted hash tree of regions, racks and shards.

A row descends the tree. At each level every child draws a number from the row's
key, and the smallest draw wins; a child's chance is its share of the weight. A
draw depends on the key, the child and the child's weight alone, so a change of
weights moves rows only into or out of the subtrees whose weights changed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.text import running_total

# Weights of shards: regions hold racks, racks hold shards. Shards are numbered
# from 0 in this order.
Tree = list[list[list[float]]]


def even_tree(shards: int, racks: int = 2, shards_per_rack: int = 4) -> Tree:
    """A tree of equal shards; the last region and rack hold what remains."""
    numbers = [1.0] * shards
    rows = [numbers[i : i + shards_per_rack] for i in range(0, shards, shards_per_rack)]
    return [rows[i : i + racks] for i in range(0, len(rows), racks)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own. No other subtree's
    weight changes, so rows move only into the new shard."""
    return [*tree, [[weight]]]


def _winner(key: Column, children: Column) -> Column:
    """The number of the child with the smallest exponential draw. children: an
    array of (node, weight), node being unique in the tree."""

    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["node"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["place"].alias("place"))

    return F.array_min(F.transform(children, draw))["place"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of a key, from the key and the tree alone. A NULL key has a shard
    as any other. Nodes without weight get no rows."""

    def children(path: tuple[int, ...], weights: list[float]) -> Column:
        return F.array(*[
            F.struct(F.lit("/".join(map(str, (*path, i)))).alias("node"), F.lit(float(w)).alias("weight"), F.lit(i).alias("place"))
            for i, w in enumerate(weights) if w > 0
        ])

    def choose(path: tuple[int, ...], subtree, first: int) -> Column:
        if not isinstance(subtree[0], list):
            return F.lit(first) + _winner(key, children(path, subtree))
        won = _winner(key, children(path, [_weight(child) for child in subtree]))
        chosen = None
        for i, child in enumerate(subtree):
            if _weight(child) > 0:
                below = choose((*path, i), child, first)
                chosen = F.when(won == i, below) if chosen is None else chosen.when(won == i, below)
            first += _shards(child)
        return chosen

    return choose((), tree, 0).cast("int")


def _weight(subtree) -> float:
    return sum(map(_weight, subtree)) if isinstance(subtree, list) else subtree


def _shards(subtree) -> int:
    return sum(map(_shards, subtree)) if isinstance(subtree, list) else 1


def shard_documents(docs: DataFrame, tree: Tree, order: list[str], key: str = "doc_id") -> DataFrame:
    """docs with `shard` and `slot`, the row's place in its shard, gapless from 0.
    Slots follow a hash of the `order` columns; rows equal in all of them take
    their slots in any order. Same-named columns of docs are replaced."""
    placed = docs.withColumn("shard", shard_of(F.col(key), tree))
    return running_total(placed, "shard", order, F.lit(1), "slot")
