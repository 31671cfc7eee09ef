"""Language identification by rank order: a document's most frequent letter
n-grams are compared with those of each language.

A language's profile is its n-grams in order of frequency. The distance of a
document is how far its own ranks are out of place in the profile, summed; an
n-gram that the profile lacks counts as far as can be."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplog.llm.text import per_text

PROFILE_LENGTH = 300
UNKNOWN = "und"
# For each code point, whether it is a letter. Numerals such as ½ and Ⅷ are none.
_IS_LETTER = np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool)
_SPACE = np.int64(32)
# Letters counted at once while learning.
_PIECE = 1_000_000


def ngrams(text: str) -> np.ndarray:
    """Codes of the text's runs of one to three letters in lower case. A space
    stands for the start or end of a word, and is never inside a run."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _IS_LETTER[points]
    ends = np.append(letters[1:], True)  # of what stands between words, the last character stays
    points = np.where(letters, points, _SPACE)[letters | ends] if letters.any() else np.full(2, _SPACE)
    single = points[points != _SPACE]
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    return np.concatenate((single, pairs, triples[points[1:-1] != _SPACE]))


def most_frequent(codes: np.ndarray, length: int) -> np.ndarray:
    """The distinct codes by falling count, ties by code."""
    values, counts = np.unique(codes, return_counts=True)
    return values[np.lexsort((values, -counts))][:length]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) rows to n-gram counts, one set for each piece of text."""
    names = ["lang", "ngram", "n"]

    def counted(lang: str, texts: list[str]) -> pa.RecordBatch:
        values, counts = np.unique(ngrams(" ".join(texts)), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], names)

    for batch in batches:
        held: dict[str, list[str]] = {}
        sizes: dict[str, int] = {}
        for lang, text in zip(batch.column(0), batch.column(1)):
            lang, text = lang.as_py(), text.as_py()
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > _PIECE:
                yield counted(lang, held.pop(lang))
                sizes[lang] = 0
        for lang, texts in held.items():
            yield counted(lang, texts)


def learn_profiles(labelled: DataFrame, lang: str = "lang", text: str = "text", length: int = PROFILE_LENGTH) -> dict[str, list[int]]:
    """The `length` most frequent n-grams of each language, over all rows that
    have both a language and a text. No rows give no profiles. Only these few
    numbers a language come to the driver."""
    pairs = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = pairs.mapInArrow(_count_ngrams, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return profiles


def language_of(profiles: dict[str, list[int]]):
    """A column function: text to (lang, score). The score is 1 less the distance
    as a share of the largest one. Ties go to the language first in order of
    name. Texts without a letter, and NULL, are 'und' with score 0; so is every
    text where no profile was learned."""
    names = sorted(profiles)
    longest = max(map(len, profiles.values()), default=0)

    def prepare():
        codes = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names])) if names else np.empty(0, np.int64)
        ranks = np.full((len(names), len(codes) + 1), -1)
        for row, name in enumerate(names):
            ranks[row, np.searchsorted(codes, profiles[name])] = np.arange(len(profiles[name]))

        def identify(text: str) -> tuple[str, float]:
            found = ngrams(text)
            if not len(found) or not names or not (found > _SPACE).any() or len(found) < 3:
                return UNKNOWN, 0.0
            top = most_frequent(found, longest)
            at = np.searchsorted(codes, top)
            at[codes[np.minimum(at, len(codes) - 1)] != top] = len(codes)
            known = ranks[:, at]
            apart = np.where(known < 0, longest, np.abs(known - np.arange(len(top)))).sum(1)
            best = int(apart.argmin())
            return names[best], float(1 - apart[best] / (longest * len(top)))

        return identify

    return per_text("lang string, score double", prepare)
