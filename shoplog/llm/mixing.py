"""Mixing sources to target weights on a curriculum that changes with time.

Each source's weight follows a line over training time, from 0 to 1. Its integral
is the source's share of all words. Inverting it gives the time at which a
source's next word is due, and so the position of every document; sorting by
position gives the training order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplog.llm.text import WORD, running_total

# The most times that the mix takes one document.
MAX_REPEATS = 3
# A ramp is a source's weight at the start and at the end, around a mean of 1.
RAMPS = ((1.5, 0.5), (0.5, 1.5))


def n_words(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Words to take from each source. sizes: source and source_size, one row per
    source. Sources in order of name, NULL last, weigh `weights` in turn and share
    the size of all. None gives more than MAX_REPEATS times its size: what is above
    goes to the others by weight. Adds weight, target, and the ramp.

    The targets are min(MAX_REPEATS * size, level * weight). Sources reach their
    limit in order of limit over weight; the level is the highest of those that
    follow from each number of sources at their limit."""
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = F.row_number().over(by_name) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), place % len(values) + 1)
    ranked = sizes.select(
        "source", "source_size",
        pick(list(map(float, weights))).alias("weight"),
        pick([r[0] for r in RAMPS]).alias("ramp_start"),
        pick([r[1] for r in RAMPS]).alias("ramp_end"),
        (F.col("source_size") * MAX_REPEATS).cast("double").alias("limit"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    levels = ranked.withColumn("level", (total - full) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))).drop("limit", "level")


def plan_mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (1, 2, 3), carry: str = "*") -> DataFrame:
    """One row for each row of docs, with its `carry` columns in `row`, and with size, source_size, target,
    positions and tie: a training position from 0 to 1 for each time that the mix takes the
    document, MAX_REPEATS at most, and what orders documents with one position (source,
    id and a hash of the text).

    A source is read in an order drawn by a hash of id and text, again from its
    start when it ends, until its target is reached to within half a document.
    Documents without words take part with no positions."""
    named = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.select(
        F.struct(carry).alias("row"), named.alias("name"), F.col(id).alias("id"),
        F.xxhash64(F.col(text)).alias("content"), n_words(F.col(text)).alias("size"),
    )
    sizes = sized.groupBy("name").agg(F.sum("size").alias("source_size"))
    sizes = sizes.select(F.when(F.col("name") != "", F.col("name")).alias("source"), "source_size")
    targets = source_targets(sizes, weights).withColumn("name", F.coalesce("source", F.lit(""))).drop("source")
    due = running_total(sized, "name", ["id", "content"], F.col("size"), "before").join(targets, "name")

    def position(done: Column) -> Column:
        """The time at which the integral of the source's ramp reaches `done`."""
        start, end = F.col("ramp_start"), F.col("ramp_end")
        return 2 * done / (start + F.sqrt(start * start + 2 * (end - start) * done))

    starts = [F.col("before") + F.col("source_size") * again for again in range(MAX_REPEATS)]
    taken = [F.when((F.col("size") > 0) & (s + F.col("size") / 2 <= F.col("target")), position(s / F.col("target"))) for s in starts]
    return due.select("row", "size", "source_size", "target", F.array_compact(F.array(*taken)).alias("positions"), F.struct("name", "id", "content").alias("tie"))


def in_training_order(plan: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, sorted by position
    over range partitions. Every source begins at position 0, so ties are common; they
    are sorted too, and reruns agree."""
    return plan.select("row", "tie", F.explode("positions").alias("position")).orderBy("position", "tie").select("row.*")


def with_places(mix: DataFrame) -> DataFrame:
    """The mix, written in training order and read again, with `place`: the number of
    documents before this one in that order. Spark reads files in any order, but
    numbers them as it writes; a longer name is a later one. Only the files' row counts,
    one row each, are added up in one task."""
    placed = mix.select("*", "_metadata.file_name", "_metadata.row_index")
    earlier = Window.orderBy(F.length("file_name"), "file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = placed.groupBy("file_name").agg(F.count("*").alias("n"))
    starts = files.select("file_name", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    counted = placed.join(F.broadcast(starts), "file_name").withColumn("place", F.col("start") + F.col("row_index"))
    return counted.select(*mix.columns, "place")
