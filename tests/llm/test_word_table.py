"""The table of common words: what it holds, and that it never changes a result."""

import os

from tokenizers import Tokenizer

from shoplog.llm import bpe


def test_common_words_are_encoded_as_the_tokenizer_does(spark):
    texts = ["The cat, the CAT\tand the dog", None, "", " \n", "a\U000f0001b \U000f0000 \x1d\U000f0003", "the " * 50, "x" * 5_000, "a b \x1cc", "the　cat"]
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    table = bpe.common_words(docs)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {"the", "The", "cat,", "dog"} <= table.keys() and "" not in table and "x" * 5_000 not in table
    for common in (table, {}):
        rows = docs.select("text", bpe.encode_and_decode(common)("text").alias("t")).select("text", "t.*").collect()
        for row in rows:
            ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
            assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
            assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_no_documents_have_no_common_words(spark):
    assert bpe.common_words(spark.createDataFrame([], "text string")) == {}


def test_rare_words_stay_out(spark):
    docs = spark.createDataFrame([("often " * 200_000,), ("once",), ("again and",)], "text string")
    old, bpe.COMMON_SHARE = bpe.COMMON_SHARE, 1_000
    try:
        assert bpe.common_words(docs).keys() == {"often"}
    finally:
        bpe.COMMON_SHARE = old
