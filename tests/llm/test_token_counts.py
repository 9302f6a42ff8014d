"""Token counts against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starward.llm.token_counts import TokenCounter, token_count

pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def counter(file):
    return TokenCounter(file, remember=50, piece=20)  # small, so that both limits are met


def expected(counter, text: str) -> int:
    return len(counter.tokenizer.encode(text, add_special_tokens=False))


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text(alphabet="abtheing'sLL 12\n\t.,!éΣςİ中<|>", max_size=200)))
def test_counts_equal_the_tokenizers(counter, text):
    text = text.encode("utf-8", "replace").decode()
    assert counter.count(text) == expected(counter, text)


@pytest.mark.parametrize("text", ["", " \n ", "one <|endoftext|><|startoftext|> two", "<|endoftext", "ab\U00032808ba", "೜ a"])
def test_odd_texts(counter, text):
    assert counter.count(text) == expected(counter, text)


def test_one_very_long_word(counter):
    word = "".join(random.Random(4).choices("abcdeinrst", k=100_000))
    assert counter.count(word) == expected(counter, word)


def test_column_of_counts(spark, file):
    rows = [(1, "Hello there", 5), (1, "Hello there", 6), (2, None, 7), (None, "", 8)]
    counted = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").withColumn("tokens", token_count(F.col("text"), file))
    assert sorted(r["tokens"] for r in counted.collect()) == [0, 0, 2, 2]
