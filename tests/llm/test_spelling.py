"""Spelling variants against a comparison of all words with each other. The words are
made up."""

import random
from collections import Counter

from shoplog.llm.spelling import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def by_hand(counts: Counter, ratio: int = 10) -> dict[str, tuple]:
    n = {w: c for w, c in counts.items() if w and len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    found = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        found[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return found


def variants(spark, rows):
    got = spelling_variants(spark.createDataFrame(rows, "word string, n long, node string, at int")).collect()
    found = {r.word: tuple(r)[1:] for r in got}
    assert len(found) == len(got)
    return found


def test_against_all_pairs(spark):
    draw = random.Random(7)
    words = ["".join(draw.choice("aé") for _ in range(draw.randint(6, 10))) for _ in range(500)]
    words += ["a" * i for i in range(5, 40)] + ["straßen", "strassen", "straßem", "xstraßen", "straßenx", "stra\U0001f600en"]
    counts = Counter()
    rows = [(None, 5, "x", 1)]
    for word in words:
        for _ in range(draw.randint(1, 2)):
            n = draw.choice([1, 2, 3, 40, 500, 6000])
            counts[word] += n
            rows.append((word, n, "x", 1))
    expected = by_hand(counts)
    assert max(row[3] for row in expected.values()) > 5
    assert any(row[1] not in (row[0], word) for word, row in expected.items())
    assert variants(spark, rows) == expected


def test_few_and_long_words(spark):
    assert variants(spark, []) == {}
    assert variants(spark, [("longword", 3, "x", 1)]) == {"longword": (None, "longword", 3, 0, None)}
    long = "ab" * 10_000
    found = variants(spark, [(long, 2, "x", 1), (long + "a", 20, "x", 1), ("c" + long, 2, "x", 1)])
    assert found[long] == (long + "a", long + "a", 2, 2, 20)
