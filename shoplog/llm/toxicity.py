"""Toxicity by a factorisation machine over hashed words.

Beside a weight for each word, every word has a short vector, and two words in
one document add the product of theirs. So a pair can count for more than its
parts: an insult beside the name of a group weighs more than each alone."""

import re
from functools import reduce
from operator import or_

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplog.llm.text import SeenWords, per_text

TERMS = 1 << 20
# Labelled documents of each class that a model learns from, at most.
MAX_PER_CLASS = 6_000
FACTORS = 4
MIN_DOCUMENTS = 8
LEARNING_RATE, PULL = 0.1, 5e-4
_WORDS = re.compile(r"\w+")


def _term(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass")) % TERMS


_terms = SeenWords(_term)


def terms_of(text: str) -> list[int]:
    """The text's distinct hashed words, in lower case."""
    return sorted({_terms[word] for word in set(_WORDS.findall(text.lower()))})


hashed_terms = per_text("terms array<int>", lambda: lambda text: (terms_of(text),))


class Machine:
    """terms: the known hashed terms, sorted; weights: one row for each, the
    linear weight first, then its vector."""

    def __init__(self, bias: float, terms: np.ndarray, weights: np.ndarray):
        self.bias, self.terms, self.weights = bias, terms, weights

    def score(self, found: list[int]) -> float:
        """The probability of toxicity, from 0 to 1."""
        found = np.array(found, np.int64)
        at = np.searchsorted(self.terms, found)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == found] if len(self.terms) else at[:0]
        rows = self.weights[at]
        pairs = (rows[:, 1:].sum(0) ** 2 - (rows[:, 1:] ** 2).sum(0)).sum() / 2
        return float(_sigmoid(self.bias + rows[:, 0].sum() + pairs))


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit(documents: list[np.ndarray], toxic: np.ndarray, passes: int = 20, batch: int = 128, least_steps: int = 600, seed: int = 1) -> Machine:
    """Learn from the terms of each document and whether it is toxic (1 or 0).
    Terms in fewer than MIN_DOCUMENTS documents are left out, and both classes weigh
    the same. With one class or none, every text scores 0."""
    if len(set(toxic.tolist())) < 2:
        return Machine(-30.0, np.empty(0, np.int64), np.empty((0, 1 + FACTORS)))
    terms, counts = np.unique(np.concatenate(documents), return_counts=True)
    terms = terms[counts >= min(MIN_DOCUMENTS, max(1, len(documents) // 20))]
    rows = [np.flatnonzero(np.isin(terms, found, assume_unique=True)) for found in documents]
    usable = np.flatnonzero([len(row) for row in rows])
    draw = np.random.default_rng(seed)
    weights = np.concatenate((np.zeros((len(terms), 1)), draw.normal(0, 0.01, (len(terms), FACTORS))), 1)
    squares = np.full_like(weights, 1e-2)
    share = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    bias, bias_square = 0.0, 1e-2
    batches = max(1, len(usable) // batch)
    for _ in range(max(passes, least_steps // batches) if len(usable) else 0):
        for some in np.array_split(draw.permutation(usable), batches):
            lengths = np.array([len(rows[i]) for i in some])
            at = np.concatenate([rows[i] for i in some])
            first = np.cumsum(lengths) - lengths
            here = weights[at]
            sums = np.add.reduceat(here, first)
            own = np.add.reduceat((here[:, 1:] ** 2).sum(1), first)
            found = _sigmoid(bias + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - own) / 2)
            error = (found - toxic[some]) * share[some] / len(some)
            document = np.repeat(np.arange(len(some)), lengths)
            used, where = np.unique(at, return_inverse=True)
            slopes = [error[document], *(error[document] * (sums[document, k] - here[:, k]) for k in range(1, 1 + FACTORS))]
            step = np.stack([np.bincount(where, slope) for slope in slopes], 1)
            squares[used] += step**2
            rate = LEARNING_RATE / np.sqrt(squares[used])
            moved = weights[used] - rate * step
            # the pull to zero clears what words of no account have picked up
            weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - PULL * rate, 0)
            bias_square += error.sum() ** 2
            bias -= LEARNING_RATE * error.sum() / np.sqrt(bias_square)
    return Machine(bias, terms, weights.astype(np.float32))


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", toxic: str = "toxic", max_per_class: int = MAX_PER_CLASS) -> Machine:
    """Fit a machine to the texts that labels (id, and toxic 1 or 0) marks.

    About max_per_class documents of each class at most, drawn by a hash of their
    id, are learned from; only their hashed words come to the driver. Rows without
    an id or a label are left out, and a document without a text has no words."""
    marked = labels.select(F.col(id).alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)").dropna()
    counts = {row.toxic: row["count"] for row in marked.groupBy("toxic").count().collect()}
    slots = 1 << 20
    chosen = [
        (F.col("toxic") == label) & (F.pmod(F.xxhash64("id"), F.lit(slots)) < slots * min(1.0, max_per_class / n))
        for label, n in counts.items()
    ]
    drawn = marked.where(reduce(or_, chosen, F.lit(False)))
    # the draw has about 2 * max_per_class rows at most
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(drawn), "id")
    rows = texts.select("id", "toxic", hashed_terms("text")["terms"].alias("terms")).toPandas().sort_values("id", kind="stable")
    return fit([np.asarray(terms, np.int64) for terms in rows["terms"]], rows["toxic"].to_numpy())


def toxicity_score(machine: Machine):
    """A column function: whole text to its probability of toxicity. NULL scores
    as the empty text."""
    return per_text("score double", lambda: lambda text: (machine.score(terms_of(text)),))
