"""The two language models: exact counts, proper probabilities and held-out accuracy."""

import math
from collections import Counter
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourse.llm import code_filter, kneser_ney, suffix_tree
from bourse.llm.kneser_ney import judge_quality
from bourse.llm.stored import stored
from bourse.llm.suffix_tree import TreeRule, score_documents
from bourse.session import shared_folder
from tests.llm.conftest import prose
from tests.llm.test_duplicates import BLANKS, LOWER


def tokens(text):
    text = (text or "").translate(LOWER)
    return [*"".join(" " if c in BLANKS else c for c in text).split(" "), None]


def test_baseline_equals_plain_counting(odd_docs, odd_texts):
    split = {i: [w for w in tokens(t) if w != ""] for i, t in enumerate(odd_texts)}
    learned = {i for i in split if i % 3}
    count = Counter(w for i in learned for w in split[i])
    total = sum(count.values())
    for r in score_documents(odd_docs, F.col("doc_id") % 3 != 0, common_share=0.01).collect():
        words = split[r.doc_id]
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id not in learned, len(words), sum(count[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_suffix_tree_predicts_held_out_text_better_than_word_counts(spark):
    words = "ka lo mi ru ten sol ver dan".split()
    chain = lambda i: " ".join(words[(i + k + k // 7) % 8] for k in range(200))
    docs = spark.createDataFrame([(i, chain(i)) for i in range(100)], "doc_id bigint, text string")
    rows = [r for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect() if r.held_out]
    assert all(r.score > r.base_score for r in rows)


def plain_tree(texts, rule):
    """P(word | previous words) from plain counts: a function of the words before and the next one."""
    runs = [Counter() for _ in range(rule.depth + 1)]
    for words in texts:
        words = ["<start>", *words]
        for length in range(rule.depth + 1):
            runs[length].update(tuple(words[i : i + length + 1]) for i in range(length == 0, len(words) - length))
    total, distinct = sum(runs[0].values()), len(runs[0])
    met = lambda c: len(texts) if c == ("<start>",) else runs[len(c) - 1][c]
    after = {}
    for length in range(1, rule.depth + 1):
        for run, n in runs[length].items():
            if n >= rule.least_count:
                after.setdefault(run[:-1], {})[run[-1]] = n

    def probability(context, word):
        if not context:
            return (runs[0][(word,)] + 1) / (total + distinct + 1)
        seen, n = after.get(context, {}), met(context)
        if not seen or not tells(context):
            return probability(context[1:], word)
        rest = n - sum(seen.values())
        return (seen.get(word, 0) + (2 * rest + len(seen)) * probability(context[1:], word)) / (n + rest + len(seen))

    @lru_cache(None)
    def tells(context):
        seen, n = after[context], met(context)
        shorter = {w: probability(context[1:], w) for w in seen}
        rest = n - sum(seen.values())
        bits = sum(k / n * math.log2(k / n / shorter[w]) for w, k in seen.items())
        return bits + (rest / n * math.log2(rest / n / (1 - sum(shorter.values()))) if rest else 0) >= rule.least_gain

    return probability, {c for c in after if tells(c)}, [w for w, in runs[0]]


def test_tree_scores_equal_plain_counting(odd_docs, odd_texts):
    split = [[w for w in tokens(t) if w != ""] for t in odd_texts]
    rule = TreeRule(least_count=2)
    probability, contexts, words = plain_tree([split[i] for i in range(len(split)) if i % 3], rule)
    assert {len(c) for c in contexts} == {1, 2}
    for context in sorted(contexts, key=str)[:20]:
        assert sum(probability(context, w) for w in [*words, "never met"]) == pytest.approx(1)
    for share in (0.01, 0.0):
        for r in score_documents(odd_docs, F.col("doc_id") % 3 != 0, rule, common_share=share).collect():
            text = ["<start>", *split[r.doc_id]]
            wanted = sum(math.log10(probability(tuple(text[max(i - rule.depth, 0) : i]), text[i])) for i in range(1, len(text)))
            assert r.score == pytest.approx(wanted)


def test_other_text_removes_no_context_from_the_tree(spark):
    mine = [(i, " ".join(f"{w}{i % 7}" for w in "ka lo mi ru ten".split())) for i in range(70)]
    other = [(1000 + i, prose(i, 300)) for i in range(300)]

    def runs(rows):
        texts = spark.createDataFrame(rows, "doc_id bigint, text string").select("text")
        words = texts.mapInArrow(suffix_tree._words("text"), "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
        total, distinct = words.agg(F.sum("n"), F.count("*")).first()
        return {r.run for r in suffix_tree.build_tree(texts, words, total, distinct).collect()}

    few, many = runs(mine), runs(mine + other)
    assert few <= many and len(many) > 5 * len(few)


def test_probabilities_of_next_bytes_add_up(spark):
    text = spark.createDataFrame([(prose(1, 2000),)], "text string")
    grams = text.mapInArrow(kneser_ney._grams("text", 5), "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    model = kneser_ney.build_model(kneser_ney._continuations(grams, 5), 5)
    share = np.bincount(model._column, minlength=model._log_probs.shape[1])
    assert np.allclose((10.0**model._log_probs) @ share, 1, atol=1e-3)


def test_learning_from_nothing(no_docs, odd_docs, odd_texts):
    assert score_documents(no_docs, F.lit(True)).count() == 0
    rows = score_documents(odd_docs, F.lit(None).cast("boolean")).collect()
    assert {(r.n_known, r.train_tokens, r.held_out) for r in rows} == {(0, 0, True)} and len(rows) == len(odd_texts)


def test_junk_is_rejected_and_clean_text_kept(spark):
    junk = lambda i: "!!".join(prose(i, 80).upper().split())
    texts = [(i, junk(i) if i % 10 == 0 else prose(i, 40 + i), "aa" if i % 2 else "bb") for i in range(300)] + [(900, None, "aa"), (901, "", None), (902, prose(902, 50), None)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 10], "doc_id bigint")
    found = {r.doc_id: r.accepted for r in judge_quality(docs, trusted).collect()}
    assert not any(found[i] for i in range(0, 300, 10)) and not found[900] and not found[901] and found[902]
    assert sum(found[i] for i in range(300) if i % 10) >= 265
    nobody = {r.doc_id: r.accepted for r in judge_quality(docs, trusted.limit(0)).collect()}
    assert nobody[10] and nobody[11] and not nobody[901]


def test_clean_text_of_languages_with_few_trusted_documents_is_kept(spark):
    texts = [(i, prose(i, 60 + i % 40), "rare" if i % 40 < 2 else "aa") for i in range(240)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(120)], "doc_id bigint")
    rows = judge_quality(docs, trusted).collect()
    assert all(r.accepted for r in rows if r.doc_id < 120)
    assert sum(r.accepted for r in rows if r.lang == "rare") >= 11


def test_small_batches_are_counted_in_large_lots():
    codes = np.random.default_rng(1).integers(-(2**62), 2**62, 60_000)
    batches = (pa.RecordBatch.from_arrays([pa.array(part)], ["code"]) for part in np.split(codes, 300))
    pages = [page for found in code_filter._by_page(iter, 50)(batches) for page in found.column("page").to_pylist()]
    assert sorted(pages) == list(range(50))


def test_scores_do_not_depend_on_how_many_runs_every_task_holds(odd_docs, monkeypatch):
    scores = lambda: {r.doc_id: [r.n_known, r.base_score, r.score] for r in score_documents(odd_docs, F.lit(True), TreeRule(least_count=2)).collect()}
    every = scores()
    for most in (0, 40):
        monkeypatch.setattr(suffix_tree, "MOST_COMMON", most)
        found = scores()
        assert found.keys() == every.keys() and all(found[i] == pytest.approx(every[i]) for i in every)


def test_rare_runs_are_looked_up_in_several_joins(odd_docs, monkeypatch):
    monkeypatch.setattr(suffix_tree, "MOST_COMMON", 0)
    scores = lambda: {r.doc_id: [r.n_known, r.base_score, r.score] for r in score_documents(odd_docs, F.lit(True), TreeRule(least_count=2)).collect()}
    once = scores()
    monkeypatch.setattr(suffix_tree, "JOINED", 10)
    found = scores()
    assert found.keys() == once.keys() and all(found[i] == pytest.approx(once[i]) for i in once)


def test_scoring_leaves_no_run_counts_or_look_ups_behind(odd_docs):
    made = Path(shared_folder(odd_docs.sparkSession, "llm").removeprefix("file:"))
    tables = lambda: {f.name for f in made.iterdir()} if made.exists() else set()
    before = tables()
    assert score_documents(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert sorted(name[:-33] for name in tables() - before) == ["run-weights", "scores"]


def test_few_unknown_codes_pass_the_filter_of_known_ones(spark):
    codes = np.random.default_rng(2).integers(-(2**62), 2**62, 40_000)
    known = spark.createDataFrame([(int(c),) for c in codes[:10_000]], "run bigint")
    passed = code_filter.may_be_known(code_filter.known_codes(known, 160_000), codes)
    assert set(range(10_000)) <= set(passed.tolist()) and len(passed) < 10_600


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in blocks.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    table = stored(spark.range(1000).groupBy((F.col("id") % 5).alias("k")).count(), "counts")
    assert not files() - before
    assert len(table.collect()) == 5
