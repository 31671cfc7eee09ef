"""Quality rules as a ledger: every rule is judged once per document and kept as
one bit beside the measurements; policies are masks over those bits.

A policy can be changed, versioned or taken apart without reading a text again:
a document is kept if none of the policy's bits is set, and the cost of each rule
is a count over distinct bit patterns."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplog.llm.text import per_text

SYMBOLS = "#*$%&|<>"
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long, n_capitals long"
)


def _repeated_words(words: list[bytes]) -> int:
    """Words inside any run of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-2] * len(numbers) + ids[1:-1]
    if len(numbers) > 2_000_000:  # three such numbers would overflow one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    _, which, times = np.unique(pairs * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    if len(times) == len(which):
        return 0
    again = times[which] > 1
    inside = np.zeros(len(words), bool)
    for place in range(3):
        inside[place : place + len(again)] |= again
    return int(inside.sum())


def measure_text(text: str) -> tuple:
    """The fields of MEASURES for one text. Lines are split at line feeds; those
    without a word count neither as lines nor as repeats."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    spaces = sum(map(text.count, " \t\n\x0b\x0c\r"))
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    )


measure = per_text(MEASURES, lambda: measure_text)


def rules() -> dict[str, Column]:
    """Each rule's condition of failure over the measurements. A rule keeps its
    place, and so its bit, for good: new rules go to the end."""
    n_words, word_chars = F.col("n_words"), F.col("word_chars")
    return {
        "too_few_words": n_words < 50,
        "repeated_passages": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbols": 10 * F.col("n_symbols") > word_chars,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "capitals": 2 * F.col("n_capitals") > word_chars,
        "word_length": (word_chars < 2 * n_words) | (word_chars > 20 * n_words),
    }


# Policy versions: the rules that reject a document.
BASE_POLICY = ("too_few_words", "repeated_passages")
POLICIES = {
    "1": BASE_POLICY,
    "2": (*BASE_POLICY, "symbols", "repeated_lines", "capitals", "word_length"),
}


def mask_of(rule_names: tuple[str, ...]) -> int:
    """The bits of these rules."""
    order = list(rules())
    return sum(1 << order.index(name) for name in rule_names)


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """The ledger: docs with every field of MEASURES and `failures`, one bit for
    each failed rule. Reads each text once. A NULL text counts as empty, which
    fails too_few_words alone. Columns of docs with those names are replaced."""
    names = [field.split()[0] for field in MEASURES.split(", ")]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, "failures")]
    measured = docs.select(*kept, measure(F.col(text)).alias("_measured"))
    ledger = measured.select("*", "_measured.*").drop("_measured")
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(rules().values())]
    return ledger.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def passes(rule_names: tuple[str, ...]) -> Column:
    """Whether a row of the ledger fails none of these rules."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(rule_names))) == 0


def ablate(ledger: DataFrame, rule_names: tuple[str, ...]) -> DataFrame:
    """For each rule of a policy: the documents that fail it, and those that only
    it rejects, which the policy without it would keep. Works on the counts of
    distinct bit patterns, at most 2 to the number of rules. An empty ledger gives
    no rows."""
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask_of(rule_names))).alias("pattern")).count()
    bit_of = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of((r,))).alias("bit")) for r in rule_names]))
    failed = F.col("pattern").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("pattern", "count", bit_of.alias("r")).select("pattern", "count", "r.*")
        .groupBy("rule")
        .agg(
            F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("fail"),
            F.sum(F.when(F.col("pattern") == F.col("bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )
