"""What the document operators share: words, shingle sets, and functions of one
text run over Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Words are runs of anything but the six ASCII white-space characters, which are
# also those that bytes.split() separates by.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"
LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

# Entries a worker's table of seen words may hold before it starts afresh.
MAX_SEEN_WORDS = 250_000
# Texts whose results a worker holds at once.
ROWS_AT_ONCE = 256


class SeenWords(dict):
    """word -> compute(word), remembered for the words seen last."""

    def __init__(self, compute, limit=MAX_SEEN_WORDS):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def per_text(returns: str, prepare: Callable[[], Callable[[str], tuple]]) -> Callable[[str | Column], Column]:
    """A column function that maps a text (NULL: the empty text) to a struct of
    the fields in `returns`. prepare() runs once per task and gives the function
    of one text, which returns a tuple."""

    def call(column: str | Column) -> Column:
        schema = T.StructType.fromDDL(returns)
        kinds = [to_arrow_type(field.dataType) for field in schema.fields]

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            function = prepare()
            for batch in batches:
                for start in range(0, len(batch) or 1, ROWS_AT_ONCE):
                    rows = [function(text.as_py() or "") for text in batch.slice(start, ROWS_AT_ONCE)]
                    columns = list(zip(*rows)) if rows else [()] * len(kinds)
                    arrays = [pa.array(values, kind) for values, kind in zip(columns, kinds)]
                    yield pa.StructArray.from_arrays(arrays, names=schema.names)

        return F.arrow_udf(apply, schema)(column)

    return call


_word_hashes = SeenWords(xxhash.xxh3_64_intdigest)
_PLACE = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_set(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of `width` words, A-Z
    lower-cased. A text with fewer words gives one hash of them all; one without
    words gives none."""
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_ASCII).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    ends = len(words) - width + 1
    mixed = np.zeros(ends, np.uint64)
    for place in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _PLACE[place % 3] + hashes[place : place + ends]
    return np.unique(mixed)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, by: str, salts: int = 32) -> DataFrame:
    """Left join of rows to groups, which holds one row per key. Each group is
    repeated under `salts` salts, so the rows of one hot key meet it in as many
    tasks. A row's salt is a hash of its column `by`, so a repeated task deals its
    rows as before. NULL keys match nothing."""
    salted = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    spread = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    return spread.join(salted, [key, "_salt"], "left").drop("_salt")


def running_total(rows: DataFrame, group: str, order: list[str], amount: Column, name: str, chunks: int = 1024) -> DataFrame:
    """Add `name`: the total of `amount` over the rows before this one in its
    group. `group` must not be NULL.

    Rows are ordered by a hash of the `order` columns, then by those columns. The
    hash deals a group into chunks, each summed by its own task; the chunks'
    totals, at most `chunks` rows a group, give every chunk its start. So no group
    has to fit one task, however many rows share it."""
    rows = rows.withColumn("_amount", amount.cast("long"))
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    before = F.coalesce(F.sum("_start_amount").over(Window.partitionBy(F.col(group)).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = (
        rows.groupBy(group, "_chunk").agg(F.sum("_amount").alias("_start_amount"))
        .select(group, "_chunk", before.alias("_start"))
        .repartition(group, "_chunk")  # as the rows are, so that these need not move again
    )
    inside = F.sum("_amount").over(Window.partitionBy(F.col(group), F.col("_chunk")).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(starts, [group, "_chunk"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_amount", "_chunk", "_start", "_inside")
    )
