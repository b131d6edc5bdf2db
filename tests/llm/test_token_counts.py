"""Token counts against the tokenizer library on made-up and odd texts."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tickwise.llm import token_counts

PIECES = ["a", "B", "s", "t", "re", "ve", "ll", "d", "'", " ", "  ", "\n", "\t", "　", "\xa0", "\x85", "\x1c", "1", "²", "é", "中",
          "!", ".", "<|endoftext|>", "<|endof", "text|>", "😀", "́", "Ᲊ", "՘", "_", "'S", "\r\n"]


@pytest.mark.parametrize("block", [token_counts.BLOCK, 40])
def test_counts_equal_the_library(spark, monkeypatch, block):
    monkeypatch.setattr(token_counts, "BLOCK", block)
    rng = random.Random(3)
    texts = [None, "", " ", "x" * 3000, "one two's " * 500, "中文" * 500,
             *("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 15))) for _ in range(2000))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_bytes int")
    rows = token_counts.count_tokens(docs).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_an_empty_table_gives_no_rows(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
