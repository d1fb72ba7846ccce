"""Token counts of all beginnings against the tokenizer itself."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from reviewhouse.llm import token_counts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder with tokenizer models")

# Made-up pieces that are hard to part into words.
PARTS = ["a", "b", " ", "  ", "\n", "\t", "'re", "'ll", "'s", "'", "<|endoftext|>", "<|end", "é", "日本", "the", " hello", "23", "!", "..", " ", "²", "re", "\x1c", "😀", " " * 9]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)


@pytest.fixture(scope="module")
def tokens(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def test_every_beginning(tokenizer_file, tokens):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(1500)]
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.PrefixCounts(file.read())
    for text, found in zip(texts, counter(texts), strict=True):
        assert found.tolist() == [tokens(text[: i + 1]) for i in range(len(text))], text
    assert counter([]) == []


def test_questions_about_stored_counts(spark, tokenizer_file, tokens):
    texts = [None, "", "one", "The same words, the same words.\n\n  Then others?", "x" * 200_000, "The same words, the same words.\n\n  Then others?"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, token_counts string")
    counted = token_counts.with_token_counts(docs, tokenizer_file)
    found = counted.select("doc_id", "text", token_counts.tokens_of_first(5).alias("five"), token_counts.tokens_of_first(F.size("token_counts")).alias("all"), token_counts.longest_within(7).alias("fits"), token_counts.longest_within(0).alias("none")).collect()
    assert len(found) == len(texts)
    for r in found:
        text = r.text or ""
        assert (r.five, r.all, r.none) == (tokens(text[:5]), tokens(text), 0)
        if len(text) < 1000:
            assert r.fits == max([i for i in range(len(text) + 1) if tokens(text[:i]) <= 7])
    assert token_counts.with_token_counts(docs.limit(0), tokenizer_file).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_counts.PrefixCounts(file.read())
