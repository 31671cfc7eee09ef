"""Token files: documents as token ids, stored as compressed byte planes.

Ids are cut into blocks of a fixed size, and each block is transposed: the first
bytes of all its ids, then the second bytes, and so on. The high bytes of common
ids are alike, so each plane compresses well with zstandard.

A folder of files is a Parquet table with one row for each chunk of whole
documents: its part and place (the chunk index), the ids before it in the part, the
documents' own ids and lengths, and the planes. Parts and chunks are in order of
document id, so that order is the order of all ids. Spark's committer writes the
folder, so lost executors leave nothing behind."""

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplog.llm import bpe

BLOCK = 1 << 16
# A chunk ends with the document that brings it to so many ids.
CHUNK_IDS = 1 << 18
END_OF_DOCUMENT = 0
CHUNKS = (
    "part int, chunk int, ids_before long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"
)
# How byte-level vocabularies cut text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a tokenizer file. Its ids are the ranks of its merges,
    which lets the faster of two public encoders do the same work."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    byte_of = {letter: byte for byte, letter in enumerate(bpe.byte_letters())}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): i for piece, i in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """The function from a text to its ids, by a tokenizer file. The faster encoder
    gives up on runs of hundreds of thousands of white-space characters; the other
    one, loaded only then, encodes such a text to the same ids."""
    fast, patient = load(path), cache(lambda: bpe.load(path))

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(patient().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Four compressed byte planes for each block of ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    blocks = (ids[i : i + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4) for i in range(0, len(ids), BLOCK))
    return [pack(np.ascontiguousarray(block[:, plane])) for block in blocks for plane in range(4)]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids of to_planes()."""
    unpack = zstandard.ZstdDecompressor().decompress
    bytes_of = [np.frombuffer(unpack(plane), np.uint8) for plane in planes]
    blocks = [np.stack(bytes_of[i : i + 4], 1).reshape(-1).view("<u4") for i in range(0, len(planes), 4)]
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end it with END_OF_DOCUMENT, and write the ids to
    `folder`, in ascending order of id (NULL first, ties by a hash of the text). A
    NULL text is empty. `tokenizer` is a byte-level tokenizer file; the default is
    byte_bpe_50k.json in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = pa.schema([
        ("part", pa.int32()), ("chunk", pa.int32()), ("ids_before", pa.int64()), ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, part = text_encoder(path), TaskContext.get().partitionId()
        chunk = before = held = 0
        doc_ids: list[int | None] = []
        found: list[np.ndarray] = []

        def written() -> pa.RecordBatch:
            ids = np.concatenate(found)
            row = [part, chunk, before, len(ids), list(doc_ids), list(map(len, found)), to_planes(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, kind)], schema=kind)

        for batch in batches:
            for doc_id, content in zip(batch.column(0), batch.column(1)):
                ids = ids_of(content.as_py() or "")
                doc_ids.append(doc_id.as_py())
                found.append(np.append(ids, np.uint32(END_OF_DOCUMENT)))
                held += len(found[-1])
                if held >= CHUNK_IDS:
                    yield written()
                    chunk, before, held = chunk + 1, before + held, 0
                    doc_ids.clear()
                    found.clear()
        if found:
            yield written()

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    ordered.mapInArrow(encode, CHUNKS).write.option("compression", "none").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: doc_id, start (the ids of all documents before
    it), n_tokens, and ids as little-endian unsigned 32-bit integers."""
    chunks = spark.read.schema(CHUNKS).parquet(folder)
    sizes = chunks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    # one row for each task that wrote the files
    placed = chunks.join(F.broadcast(starts), "part")
    columns = placed.select((F.col("part_start") + F.col("ids_before")).alias("start"), "doc_ids", "lengths", "planes")
    names = ["doc_id", "start", "n_tokens", "ids"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, doc_ids, lengths, planes = (column[row].as_py() for column in batch.columns)
                ends = np.cumsum(lengths)
                ids = from_planes(planes)
                texts = [ids[end - n : end].tobytes() for end, n in zip(ends, lengths)]
                values = [pa.array(doc_ids, pa.int64()), pa.array(start + ends - lengths), pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(values, names)

    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
