"""Near duplicates and repeated lines against plain Python versions."""

from collections import Counter

import pytest

from bourse.llm.line_dedup import drop_repeated_lines
from bourse.llm.near_duplicates import Likeness, near_duplicates
from corpus_pipeline import line_dedup
from tests.llm.conftest import prose

LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
BLANKS = " \t\n\x0b\x0c\r"


def shingles(text, n):
    for blank in BLANKS:
        text = (text or "").translate(LOWER).replace(blank, " ")
    words = text.split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} if words else set()


def components(texts, n):
    sets, group = [shingles(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


@pytest.mark.parametrize("words", [2, 5])
def test_groups_equal_all_pairs(spark, odd_texts, words):
    copies = []
    for seed in range(12):
        base = prose(100 + seed, 80).split()
        for change in range(12):
            copies.append(" ".join(base[:change] + ["new"] * change + base[2 * change :]))
    texts = odd_texts + copies
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates(docs, Likeness(words=words), block=7).collect()}
    assert found == components(texts, words)


def test_repeated_keys_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "a b c"), (2, "a b c"), (3, None)], "doc_id bigint, text string")
    rows = sorted(near_duplicates(docs).collect(), key=str)
    assert [(r.doc_id, r.component_id, r.kept) for r in rows] == [(1, 1, True), (1, 1, True), (2, 1, False), (3, 3, True), (None, None, True)]


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == drop_repeated_lines(no_docs).count() == 0


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_equal_plain_counting(spark, odd_texts, keep_first):
    texts = odd_texts + [f"own {i}\n Shared line \nshared LINE\n{'often' if i % 2 else 'seldom'}" for i in range(6)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id bigint, text string, line string, doc int").repartition(4)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    lines = {i: (t or "").split("\n") for i, t in enumerate(texts)}
    times = Counter(k for some in lines.values() for k in {key(line) for line in some})
    first = {k: min(i for i in lines if k in map(key, lines[i])) for k in times}
    for r in drop_repeated_lines(docs, min_docs=3, keep_first=keep_first).collect():
        gone = [bool(key(x)) and times[key(x)] >= 3 and not (keep_first and first[key(x)] == r.doc_id) for x in lines[r.doc_id]]
        text = texts[r.doc_id]
        want = text if text is None else "\n".join(x for x, drop in zip(lines[r.doc_id], gone) if not drop)
        assert (r.text, r.n_lines, r.n_dropped, r.line, r.doc) == (want, len(gone), sum(gone), "x", r.doc_id)


def test_pipeline_leaves_long_shared_lines_in_one_document(spark):
    passage = prose(7, 60)
    rows = [(i, f"{prose(10 + i, 50)}\nshort line\n{passage}", 0) for i in range(3)] + [(3, passage, 0), (4, prose(20, 60), 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = {r.doc_id: r.text for r in line_dedup(spark, docs, "").collect()}
    assert found == {0: rows[0][1], **{i: f"{prose(10 + i, 50)}\nshort line" for i in (1, 2)}, 4: rows[4][1]}
