"""Spelling variants and the suffix-rank search against brute force on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tickwise.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "abé"])
def test_each_near_pair_is_found_once(letters):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) for _ in range(150)})
    found = []
    for right in (True, False):
        pairs = [(words[q], words[w]) for q, w in zip(*spelling.near_pairs(words, words, right))]
        found += [(q, w) for q, w in pairs if right or not w.endswith(q[len(q) // 2:])]
    assert sorted(found) == sorted((a, b) for a in words for b in words if near(a, b))


def test_forms_and_roots_equal_brute_force_also_in_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BUCKET_WORDS", 3)
    rng = random.Random(2)
    texts = [None, "", "123", "Ärger ÄRGER ärger"]
    for _ in range(60):  # made-up words, some of them one letter away from frequent ones
        word = "common" + "".join(rng.choice("xyz") for _ in range(3))
        at = rng.randrange(9)
        texts.append(" ".join([word] * rng.choice([1, 2, 30, 300]) + [word[:at] + word[at + 1:]] * rng.choice([0, 2])))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, n int")
    rows = {r.word: r for r in spelling.spelling_variants(docs, min_length=5).collect()}

    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 5}
    assert {w: r.n for w, r in rows.items()} == counts
    form = {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        form[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        assert rows[word].n_near == len(others) and rows[word].form == form[word]
        assert rows[word].form_n == (counts[form[word]] if form[word] else None)
    assert any(form[f] for f in form.values() if f)
    for word, row in rows.items():
        while form[word]:
            word = form[word]
        assert row.root == word


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
