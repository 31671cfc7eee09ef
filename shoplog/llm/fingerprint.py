"""Fingerprints of documents that can be added up: a homomorphic multiset hash.

Each paragraph (a line with a word) is hashed to a wide vector of whole numbers. A
document's fingerprint is the sum of its paragraphs' vectors, each lane modulo a power
of two. So paragraphs may come in any order, and the fingerprint of a document follows
an edit by adding and removing vectors, without the rest of its text.

A vector has three parts: a count, lanes hashed from the whole paragraph, which tell
paragraphs apart, and lanes that count set bits in hashes of the paragraph's pieces of
a few words. The last part of two fingerprints is the closer, the more pieces the
documents share, which gives their likeness."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lanes are sums modulo 2^20, written as five hexadecimal digits.
DIGITS = 5
MODULUS = 1 << 4 * DIGITS
WHOLE_LANES = 6
HASHES = 2  # of a piece; each gives 64 lanes
_LINE = r"[^\n]*[^\x20\x09-\x0D][^\n]*"
_PIECE = r"(?:[^\x20\x09-\x0D]++[\x20\x09\x0B-\x0D]*+){1,8}"
# Eight lanes are summed in one number, a byte each, for as many pieces as a byte holds.
_LOW_BITS = 0x0101010101010101
_RUN = 127


def _let(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _modulo(value: Column) -> Column:
    return value.bitwiseAND(F.lit(MODULUS - 1))


def _sums(items: Column, terms: int, term) -> Column:
    """The array of `terms` sums over the items; term(item, i) is an item's part of
    the i-th sum."""
    names = [f"s{i}" for i in range(terms)]
    zero = F.struct(*[F.lit(0).cast("long").alias(name) for name in names])
    add = lambda sums, item: F.struct(*[(sums[name] + term(item, i)).alias(name) for i, name in enumerate(names)])
    return F.aggregate(items, zero, add, lambda sums: F.array(*[sums[name] for name in names]))


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text, an array of numbers below MODULUS. Equal texts have
    equal fingerprints, as have texts with the same paragraphs in another order. NULL,
    empty and blank texts have no paragraph, so all their lanes are 0."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lines = F.regexp_extract_all(plain, F.lit(_LINE), F.lit(0))
    seeds = range(-(-WHOLE_LANES // 3))
    hashed = F.transform(lines, lambda line: F.array(*[F.xxhash64(F.lit(seed), line) for seed in seeds]))
    whole = _sums(hashed, WHOLE_LANES, lambda h, i: _modulo(F.shiftrightunsigned(h[i // 3], 20 * (i % 3))))

    pieces = F.regexp_extract_all(plain, F.lit(_PIECE), F.lit(0))
    hashed = F.transform(pieces, lambda piece: F.array(*[F.xxhash64(piece, F.lit(seed)) for seed in range(HASHES)]))

    def sums_of_run(run: Column) -> Column:
        return _sums(run, 8 * HASHES, lambda h, i: F.shiftrightunsigned(h[i // 8], i % 8).bitwiseAND(F.lit(_LOW_BITS)))

    def lanes(hashes: Column) -> Column:
        n = F.size(hashes)
        runs = F.transform(F.sequence(F.lit(0), F.floor(n / _RUN).cast("int")), lambda i: sums_of_run(F.slice(hashes, i * _RUN + 1, F.lit(_RUN))))
        one = lambda run, i: F.shiftrightunsigned(run[i // 8], 8 * (i % 8)).bitwiseAND(F.lit(255))
        return F.concat(F.array(n.cast("long")), _sums(runs, 64 * HASHES, one))

    return F.transform(F.concat(_let(hashed, lanes), whole), _modulo)


def added(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: _modulo(x + y))


def removed(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of a's paragraphs without those of b."""
    return F.zip_with(a, b, lambda x, y: _modulo(x - y))


def likeness(a: str | Column, b: str | Column) -> Column:
    """About how much of two documents is shared: 1 for equal fingerprints, near 0 if
    no piece is in both. It estimates twice the pieces in common over the pieces in
    both, repeats squared, with a standard error below 0.1."""

    def size(vector: Column) -> Column:
        """The squared length of the signs' sums: two for each set bit, less one for each piece."""
        signs = F.slice(vector, 2, 64 * HASHES)
        centred = F.transform(signs, lambda ones: _modulo(2 * ones - vector[0] + MODULUS // 2) - MODULUS // 2)
        return F.aggregate(centred, F.lit(0.0), lambda total, s: total + s * s.cast("double"))

    a, b = (F.col(side) if isinstance(side, str) else side for side in (a, b))
    difference = F.try_divide(_let(removed(a, b), size), _let(a, size) + _let(b, size))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.greatest(F.lit(0.0), 1 - difference), F.lit(0.0)))


def written(fingerprint: str | Column) -> Column:
    """The fingerprint as text: DIGITS hexadecimal digits for each lane."""
    lanes = 1 + WHOLE_LANES + 64 * HASHES

    def three(vector: Column, i: int) -> Column:  # lanes share a number, which is written at once
        held = [F.shiftleft(vector[j], 4 * DIGITS * (2 - k)) for k, j in enumerate(range(i, i + 3))]
        return F.lpad(F.hex(held[0].bitwiseOR(held[1]).bitwiseOR(held[2])), 3 * DIGITS, "0")

    return _let(F.col(fingerprint) if isinstance(fingerprint, str) else fingerprint, lambda v: F.lower(F.concat(*[three(v, i) for i in range(0, lanes, 3)])))
