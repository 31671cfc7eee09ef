"""Operators and pipeline stages on empty tables, repeated rows, rows without an id
or text, and extra columns whose names the operators use themselves. The rows are
made up for the tests."""

import os
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplog.llm import bpe, exact_dedup, language, mixing, near_dedup, secret_scan, token_files

CLASHING = ("row", "size", "name", "id", "text_sha256", "group_size", "positions", "score", "kept", "component")


def test_secrets_in_subscripts_and_typed_declarations():
    # every credential here is made up for the test
    for text, start, end in [
        ('app.config["SECRET_KEY"] = "s3cr3tK3y9f8a"', 28, 41),
        ("$settings['db'][ 'password' ] = 's3cr3tK3y9f8a';", 33, 46),
        ('password: str = "s3cr3tK3y9f8a"', 17, 30),
        ('def connect(password: str="s3cr3tK3y9f8a"):', 27, 40),
        ('token: Optional[str] = "s3cr3tK3y9f8a"', 24, 37),
        ('const apiSecret: string = "s3cr3tK3y9f8a";', 27, 40),
        ('DEFAULT = "s3cr3tK3y9f8a"\npassword: str | None = DEFAULT', 11, 24),
        # no types, though a = follows
        ("password: s3cr3tK3y9f8a&user=name", 10, 33),
        ("password: s3cr3tK3y9f8a=\nname = 'x'", 10, 24),
    ]:
        assert secret_scan.find_secrets(text)[-1] == ("named", start, end)


def test_token_files_hold_very_long_white_space(spark, tmp_path):
    texts = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    token_files.write_token_files(docs, f"{tmp_path}/tokens")
    tokenizer = bpe.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: memoryview(r.ids).cast("I").tolist() for r in token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()}
    assert found == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, token_files.END_OF_DOCUMENT] for i, t in enumerate(texts)}


def test_one_row_stays_of_repeated_rows(spark):
    rows = [(2, "a b"), (2, "a  b"), (5, "a b"), (None, "a b"), (None, "c"), (None, "c"), (7, None), (8, "")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").split()) for r in kept) == [(0, ["c"]), (2, ["a", "b"]), (7, [])]


def test_texts_with_a_start_of_their_own_are_not_hashed(spark, monkeypatch):
    hashed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        hashed.add(1)
        return text

    monkeypatch.setattr(exact_dedup.F, "sha2", lambda column, _: counted(column))
    rows = [(1, "a b"), (2, "a  b"), (3, "b"), (4, "longer"), (5, "longest"), (6, None)]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in kept) == [1, 3, 4, 5, 6]
    assert hashed.value == 2


def test_pairs_just_alike_enough_are_found(spark):
    rows = []
    for pair in range(100):
        shared = [f"p{pair}w{i}" for i in range(40)]
        rows += [(2 * pair + side, " ".join([*shared, *(f"p{pair}s{side}w{i}" for i in range(20))])) for side in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_dedup.near_duplicates(docs, width=1, percent=50).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(200)}
    assert all((1 - (p / 100) ** rows) ** bands <= 1e-6 for p in range(1, 101) for bands, rows in [near_dedup.banding(p)])


def test_large_groups_link_what_brute_force_links(spark, monkeypatch):
    """Texts that candidates chain together, though most are not linked with the group's first one."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 5)
    window = lambda i, step: " ".join(f"w{n}" for n in range(i * step, i * step + 40))
    rows = [(i, window(i, 3)) for i in range(30)] + [(100 + i, window(50 + i, 8)) for i in range(30)]
    sets = {i: set(zip(*[text.split()[k:] for k in range(3)])) for i, text in rows}
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=70)
    assert {row.doc_id: row.component_id for row in found.collect()} == label
    assert len(set(label.values())) == 31


def test_finding_letters_takes_a_fraction_of_a_second_for_a_million_characters():
    text = "Größe 3½ m, naïve été. " * 50_000
    seconds = []
    for _ in range(3):
        start = time.process_time()
        language.ngrams(text)
        seconds.append(time.process_time() - start)
    assert min(seconds) < 0.6


def test_languages_without_letters_or_profiles(spark):
    rows = [("en", "the cat and the hat"), ("de", "der Hund und das Haus"), (None, "the"), ("fr", None)]
    profiles = language.learn_profiles(spark.createDataFrame(rows, "lang string, text string"))
    texts = spark.createDataFrame([("the hat",), ("das Haus",), ("12 !",), ("½ ² Ⅷ",), ("",), (None,)], "text string")
    assert [r.found.lang for r in texts.select(language.language_of(profiles)("text").alias("found")).collect()] == ["en", "de", "und", "und", "und", "und"]
    assert {r.found.lang for r in texts.select(language.language_of({})("text").alias("found")).collect()} == {"und"}


def test_secrets_beside_very_long_words():
    # the credential is made up for the test
    start = 'token = "abcd1234efgh" '
    for long in ("g" * 1_000_000, "-" * 1_000_000, "1." * 500_000, "g: " * 300_000, "g|" * 500_000):
        assert secret_scan.find_secrets(f"{start}{long} g = 1") == [("assign", 0, 21), ("named", 9, 21)]


def test_documents_with_one_position_keep_their_order(spark):
    rows = [(i, "one two three", f"source {i:02}") for i in range(40)]
    orders = []
    for parts in (1, 7):
        docs = spark.createDataFrame(rows[::-1] if parts > 1 else rows, "doc_id long, text string, source string").repartition(parts)
        plan = mixing.plan_mix(docs, weights=(1, 1))
        orders.append([r.doc_id for r in mixing.in_training_order(plan).collect()])
        assert {tuple(r.positions) for r in plan.collect()} == {(0.0,)}
    assert orders == [list(range(40))] * 2
