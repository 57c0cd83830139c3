"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import pytest

from bourse.llm import spelling
from bourse.llm.fm_index import WordIndex, one_error_apart
from bourse.llm.spelling import document_words, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]


def expected(counts: dict, ratio: float) -> dict:
    near = {w: [v for v in counts if one_apart(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= ratio * counts[w] else None for w, b in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


def short_words(seed: int, number: int) -> dict:
    """Made-up words over few letters, so that many are one error apart."""
    rng = random.Random(seed)
    return {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.choice([1, 2, 2, 5, 9, 40]) for _ in range(number)}


LONG = {"x" * 300: 2, "x" * 301: 4, "x" * 150 + "y" + "x" * 149: 9}


# Small shards put one half's words into several of them.
@pytest.mark.parametrize("shard_letters, ratio, more", [(200, 1.5, {}), (1 << 19, 2, LONG)])
def test_variants_equal_all_pairs(spark, monkeypatch, shard_letters, ratio, more):
    monkeypatch.setattr(spelling, "SHARD_LETTERS", shard_letters)
    counts = short_words(1, 300) | more
    rows = [(w, 1) for w in counts] + [(w, n - 1) for w, n in counts.items()] + [(None, 5), ("null", None)]
    words = spark.createDataFrame(rows, "word string, n bigint").repartition(3)
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words, min_chars=1, min_count=1, ratio=ratio).collect()}
    assert found == expected(counts, ratio)


def test_error_lies_before_the_exact_letters():
    words = sorted(["ab", "abab", "bbab", "bab", "cbab", "abcb"])
    query, word = one_error_apart(WordIndex(words), ["abab", "zz"], [2, 0])
    assert [(q, words[w]) for q, w in zip(query, word)] == [(0, "bab"), (0, "bbab"), (0, "cbab")]
    assert one_error_apart(WordIndex([]), ["a"], [1])[0].size == 0


def test_document_words(spark, odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 50)
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    want = {(i, w): n for i, t in enumerate(odd_texts) for w, n in Counter(re.findall("[a-zÀ-ÿ]+", (t or "").translate(lower))).items()}
    assert {(r.doc_id, r.word): r.n for r in document_words(odd_docs).collect()} == want


def test_no_words(no_docs):
    assert spelling_variants(document_words(no_docs)).count() == 0
