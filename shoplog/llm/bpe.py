"""Encoding and decoding with a word-based BPE vocabulary through a table of
distinct words.

Text repeats its words. common_words() splits all texts, counts every distinct
word and encodes each common one once. encode_and_decode() joins the ids of that
table to the words of a text by their position; a word outside the table is encoded
where it stands, so every text comes out whole."""

import os
import re
import struct

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplog.llm.text import SeenWords, per_text

# A word is common if it fills at least one part in so many of all text. Hence the
# table sent to the tasks has no more words than this, however large the corpus.
COMMON_SHARE = 1 << 16
MAX_COMMON_BYTES = 64
# Other words a worker remembers.
SEEN_WORDS = 50_000

# White space to str.split(), but not to the vocabularies' own patterns.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_WORDS = re.compile(rf"[\S{_SEPARATORS}]+")


def load(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# Words of plain letters, with or without punctuation behind: most of any text.
_PLAIN = re.compile(r"([A-Za-z\xDF-\xF6\xF8-\xFF]+)([.,;:!?]*)")


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable
    characters stand for themselves, the others follow from code point 256."""
    others = iter(range(256, 512))
    return [chr(b) if chr(b).isprintable() and b != 32 else chr(next(others)) for b in range(256)]


class WordTable:
    """Ids and decoded pieces of the common words, and of other words met so far.
    A word is what stands between white space, which such a vocabulary drops."""

    def __init__(self, tokenizer: Tokenizer, common: dict[str, tuple[bytes, str]] | None = None):
        self.tokenizer = tokenizer
        self.common = common or {}
        self.pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.words = SeenWords(lambda word: self.common.get(word) or self._encode_word(word), SEEN_WORDS)
        self.letters = dict(enumerate(byte_letters()))
        self.model = tokenizer.model

    def _encode_word(self, word: str) -> tuple[bytes, str]:
        if plain := _PLAIN.fullmatch(word):  # needs no normalising but lower case, so the model alone will do
            parts = [part.lower().encode().decode("latin-1").translate(self.letters) for part in plain.groups() if part]
            ids = [token.id for part in parts for token in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids), self.decode(ids)

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids as little-endian unsigned 32-bit integers, and their decoded text."""
        words = _WORDS.findall(text) if any(map(text.count, _SEPARATORS)) else text.split()
        found = [entry for entry in map(self.words.__getitem__, words) if entry[0]]
        return b"".join([ids for ids, _ in found]), " ".join([pieces for _, pieces in found])

    def decode(self, ids) -> str:
        """The pieces of the ids, joined by spaces as the vocabulary's own decoder does."""
        return " ".join(map(self.pieces.__getitem__, ids))


def _file(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def common_words(docs: DataFrame, text: str = "text", path: str | None = None) -> dict[str, tuple[bytes, str]]:
    """The common words of all texts, each encoded once: word to token ids and the
    text they decode to. Empty for texts without words. Words are counted over whole
    texts; only the table, bounded by COMMON_SHARE, comes to the driver."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    words = docs.select(F.explode(F.split(text, r"\s+")).alias("word")).groupBy("word").count()
    filled = F.col("count") * F.octet_length("word")
    common = words.where(F.octet_length("word").between(1, MAX_COMMON_BYTES) & (filled * COMMON_SHARE >= size))
    rows = common.select("word", encode_and_decode({}, path)("word").alias("t")).select("word", "t.*").collect()
    return {row.word: (bytes(row.ids), row.decoded) for row in rows}


def encode_and_decode(common: dict[str, tuple[bytes, str]], path: str | None = None):
    """A column function: whole text to its token ids (little-endian unsigned
    32-bit integers) and the text they decode to. NULL counts as empty, which has no
    ids. `common` is a table from common_words(); it changes the speed, never the
    result. `path` is a tokenizer file; the default is word_bpe_49k.json in
    TOKENIZER_DIR."""
    file = _file(path)
    return per_text("ids binary, decoded string", lambda: WordTable(load(file), common).encode)
