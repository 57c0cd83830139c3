"""Language-model scores from a probabilistic suffix tree over words.

The tree keeps runs of previous words (contexts) whose next-word distribution
differs from that of the context one word shorter. A word's probability comes
from the longest kept context before it. Written in logarithms, a text's score
is its word-frequency score plus one weight for every run of words in it that
the tree knows, so scoring is a look-up and a sum: frequent runs are sent to
every task, the others are joined. Contexts are kept by fixed counts, so the tree
grows with the corpus, and further text never removes a count from it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.code_filter import frequent_codes, known_codes, may_be_frequent, may_be_known
from bourse.llm.stored import passing_tables, stored
from bourse.llm.words import lower_words, mixed, slices
from bourse.session import brief_shuffles

END = 0
# Runs whose weights every task holds, 24 bytes each.
MOST_COMMON = 2_000_000
# Tokens whose runs a task counts before they are shuffled: a run is then sent once for all of them.
COUNTED = 1 << 23
# Runs looked up by one join, and the most joins. One after another, they need the disk of one.
JOINED = 500_000
MOST_JOINS = 8
SCORED = "key {}, held_out boolean, n_tokens bigint, known bigint, base double, weight double, rare array<bigint>"


@dataclass(frozen=True)
class TreeRule:
    """Which contexts the tree keeps.

    Contexts have up to ``depth`` words. A next word counts from ``least_count``
    occurrences after the context on (255 at most). A context must tell
    ``least_gain`` bits a word more than the shorter one.
    """

    depth: int = 2
    least_count: int = 8
    least_gain: float = 0.05


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts with an end after each, every token's place in its text, and the texts' offsets."""
    words, offsets = lower_words(texts)
    offsets = offsets + np.arange(len(offsets))
    tokens = np.full(offsets[-1], END, np.int64)
    inside = np.ones(len(tokens), bool)
    inside[offsets[1:] - 1] = False
    tokens[inside] = words.view(np.int64)
    return tokens, np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets)), offsets


def run_codes(context: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The code of a run of words from that of the run without its last word and that without its first."""
    return mixed(mixed(context.view(np.uint64) + np.uint64(1)) + tail.view(np.uint64)).view(np.int64)


def _runs(tokens: np.ndarray, place: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For contexts of 1 to ``depth`` words: the context of each token, the run without its first word, and where both exist.

    The start of a text is a word of contexts; it has the code of the end before it.
    """
    tail = tokens
    for length in range(1, depth + 1):
        context = np.concatenate([np.full(min(1, len(tail)), END), tail[:-1]])
        yield context, tail, place >= length - 1
        tail = run_codes(context, tail)


def _words(text: str):
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(_tokens(part.column(text))[0]).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["run", "n"])

    return run


def _followed(text: str, length: int, shorter, frequent=None):
    """Each token after a context of ``length`` words: the whole run, the context, and the run without its first word.

    Runs that a filter rules out are left out: those with a rare shorter run, or rare themselves.
    """

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                tokens, place, _ = _tokens(part.column(text))
                *_, (context, tail, valid) = _runs(tokens, place, length)
                if shorter is not None:
                    often = may_be_frequent(shorter.value, tail)
                    valid = valid & often & np.concatenate([often[:1], often[:-1]])
                context, tail = context[valid], tail[valid]
                codes = run_codes(context, tail)
                if frequent is not None:
                    often = may_be_frequent(frequent.value, codes)
                    codes, context, tail = codes[often], context[often], tail[often]
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(context), pa.array(tail)], ["run", "context", "tail"])

    return run


def _pairs(text: str, length: int, shorter, frequent):
    def run(batches):
        for batch in _followed(text, length, shorter, frequent)(batches):
            yield batch.select(["context", "tail"])

    return run


def _named(batches):
    for batch in batches:
        codes = run_codes(batch.column("context").to_numpy(), batch.column("tail").to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(codes), *batch.columns[2:]], ["run", *batch.schema.names[2:]])


def _level(counted: DataFrame, shorter: DataFrame, rule: TreeRule, store: Callable) -> tuple[DataFrame, DataFrame]:
    """Runs one word longer than those of ``shorter``, and the shares of kept contexts left to shorter ones.

    Of N occurrences of a context, those before rarer words than ``least_count``
    and one more for each kind of next word go to the shorter context's distribution.
    """
    pairs = counted.groupBy("context", "tail").agg(F.count("*").alias("n")).where(F.col("n") >= rule.least_count)
    pairs = pairs.join(shorter.select(F.col("run").alias("tail"), F.col("p").alias("p0")), "tail")
    pairs = store(pairs, "followed-contexts")
    told = F.col("n") * F.log2(F.col("n") / F.col("p0"))
    contexts = pairs.groupBy("context").agg(F.sum("n").alias("seen"), F.count("*").alias("kinds"), F.sum(told).alias("told"), F.sum("p0").alias("p0"))
    totals = shorter.select(F.col("run").alias("context"), F.col("n").alias("total"))
    rest = F.col("total") - F.col("seen")
    other = F.when(rest > 0, rest * F.log2(rest / F.greatest(1 - F.col("p0"), F.lit(1e-9)))).otherwise(0.0)
    gain = (F.col("told") + other) / F.col("total") - F.log2("total")
    contexts = contexts.join(totals, "context").select(
        "context", "total", (2 * rest + F.col("kinds")).alias("left"), (F.col("total") + rest + F.col("kinds")).alias("whole"), (gain >= rule.least_gain).alias("kept")
    )
    contexts = store(contexts, "contexts")
    kept = contexts.where("kept")
    p = F.when(F.col("left").isNull(), F.col("p0")).otherwise((F.col("n") + F.col("left") * F.col("p0")) / F.col("whole"))
    weight = F.when(F.col("left").isNull(), 0.0).otherwise(F.log10(1 + F.col("n") / (F.col("left") * F.col("p0"))))
    runs = pairs.join(kept.select("context", "left", "whole"), "context", "left").select("context", "tail", "n", p.alias("p"), weight.alias("weight"))
    runs = store(runs.mapInArrow(_named, "run bigint, n bigint, p double, weight double"), "runs")
    return runs, kept.select(F.col("context").alias("run"), F.col("total").alias("n"), F.log10(F.col("left") / F.col("whole")).alias("weight"))


def build_tree(texts: DataFrame, words: DataFrame, total: int, distinct: int, rule: TreeRule = TreeRule()) -> DataFrame:
    """The weights of all known runs: ``run``, ``n``, ``known`` (1 for a word), ``base`` and ``weight``.

    ``texts`` has one column; ``words`` holds its word counts as ``run`` and ``n``.
    A run can have two rows, one as a context and one as its last word's; they add up.
    """
    context = texts.sparkSession.sparkContext
    plain = lambda df: df.select("run", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "weight")
    weights = words.select("run", "n", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"), F.lit(0.0).alias("weight"))
    shorter = words.where(F.col("n") >= rule.least_count).withColumn("p", (F.col("n") + 1) / F.lit(float(total + distinct + 1)))
    text, often, filters = texts.columns[0], None, []
    lots = texts.coalesce(max(context.defaultParallelism, total // COUNTED + 1))
    with passing_tables(texts.sparkSession) as store:
        for length in range(1, rule.depth + 1):
            frequent = context.broadcast(frequent_codes(texts, 2 * total, rule.least_count, _followed(text, length, often)))
            counted = lots.mapInArrow(_pairs(text, length, often, frequent), "context bigint, tail bigint")
            often = frequent
            filters.append(frequent)
            shorter, contexts = _level(counted, shorter, rule, store)
            weights = weights.unionAll(plain(contexts)).unionAll(plain(shorter.where("weight > 0")))
        weights = stored(weights, "run-weights")
    # Each executor holds a copy on disk.
    for used in filters:
        used.destroy()
    return weights


def _common_from(weights: DataFrame, least: float) -> float:
    """The count, ``least`` or more, from which on runs have ``MOST_COMMON`` rows at most."""
    # Six steps from each power of two to the next: a few hundred rows.
    step = F.floor(6 * F.log2("n")).alias("step")
    steps = weights.where(F.col("n") >= least).groupBy(step).agg(F.count("*").alias("held"), F.min("n").alias("n")).collect()
    count, held = math.inf, 0
    for found in sorted(steps, reverse=True):
        held += found.held
        if held > MOST_COMMON:
            break
        count = found.n
    return count


def _scores(common, known, depth: int, text: str):
    """Per text: its tokens, the sums over runs sent to every task, and the codes of the other runs that may be known."""

    def run(batches):
        runs, *values = common.value
        for batch in batches:
            for part in slices(batch, text):
                tokens, place, offsets = _tokens(part.column(text))
                sums, codes, owners = np.zeros((3, part.num_rows)), [], []
                text_of = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                levels = [(tokens, text_of)]
                levels += [(run_codes(c[valid], t[valid]), text_of[valid]) for c, t, valid in _runs(tokens, place, depth)]
                for found, owner in levels:
                    # In order, as neighbouring codes are looked up from the same part of memory.
                    order = np.argsort(found)
                    found, owner = found[order], owner[order]
                    at = np.minimum(np.searchsorted(runs, found), max(len(runs) - 1, 0))
                    here = runs[at] == found if len(runs) else np.zeros(len(found), bool)
                    at, owned = at[here], owner[here]
                    base, weight = (value[at] for value in values)
                    for row, value in zip(sums, (base > 0, base, weight)):
                        row += np.bincount(owned, value, part.num_rows)
                    other = np.flatnonzero(~here)
                    other = other[may_be_known(known.value, found[other])]
                    codes.append(found[other])
                    owners.append(owner[other])
                owner = np.concatenate(owners)
                rare = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=part.num_rows))]).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(rare), pa.array(np.concatenate(codes)[np.argsort(owner, kind="stable")]))
                columns = [part.column("key"), part.column("held_out"), np.diff(offsets), sums[0].astype(np.int64), sums[1], sums[2], rare]
                names = ["key", "held_out", "n_tokens", "known", "base", "weight", "rare"]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return run


def _rare_sums(scored: DataFrame, others: DataFrame, held: int, store: Callable) -> DataFrame:
    """Per text, by ``row``, the sums over its ``rare`` runs, which are looked up in the ``held`` rows of ``others``."""
    joins = min(MOST_JOINS, held // JOINED + 1)
    runs = scored.select("row", F.explode("rare").alias("run"))
    sums = lambda df: df.groupBy("row").agg(*(F.sum(c).alias(c) for c in ("known", "base", "weight")))
    found = []
    for part in range(joins):
        mine = F.pmod("run", F.lit(joins)) == part
        found.append(store(sums(runs.where(mine).join(others.where(mine).drop("n"), "run")), "rare-sums"))
    return sums(reduce(DataFrame.unionAll, found))


def score_documents(
    docs: DataFrame, training: Column, rule: TreeRule = TreeRule(), key: str = "doc_id", text: str = "text", common_share: float = 0.0
) -> DataFrame:
    """Scores every text after learning from the rows where ``training`` is true.

    Tokens are words (no ASCII white space, A-Z in lower case) and one end a
    text. Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens met in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score``, both log10 probabilities. A NULL or empty text is an end alone.
    The most frequent runs go to every task, as far as they make up ``common_share``
    of the training tokens and number at most ``MOST_COMMON``; the rest are joined.
    """
    context = docs.sparkSession.sparkContext
    learned = F.coalesce(training, F.lit(False))
    texts = docs.where(learned).select(F.col(text))
    with passing_tables(docs.sparkSession) as store:
        words = store(texts.mapInArrow(_words(text), "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")), "word-counts")
        total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        weights = build_tree(texts, words, total, distinct, rule)
    least = _common_from(weights, common_share * total)
    frequent = weights.where(F.col("n") >= least).groupBy("run").agg(F.sum("base").alias("base"), F.sum("weight").alias("weight"))
    with brief_shuffles(docs.sparkSession):
        frequent = frequent.toArrow().sort_by("run")
    common = context.broadcast(tuple(c.to_numpy() for c in frequent.columns))
    others = weights.where(F.col("n") < least)
    held = others.count()
    known = context.broadcast(known_codes(others.select("run"), 16 * held))

    rows = docs.select(F.col(key).alias("key"), F.col(text), (~learned).alias("held_out"))
    scored = rows.mapInArrow(_scores(common, known, rule.depth, text), SCORED.format(docs.schema[key].dataType.simpleString()))
    with passing_tables(docs.sparkSession) as store:
        scored = store(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
        for used in (common, known):
            used.destroy()
        rare = _rare_sums(scored, others, held, store).select("row", *(F.col(c).alias(f"rare_{c}") for c in ("known", "base", "weight")))
        both = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0))
        base = both("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
        scores = scored.drop("rare").join(rare, "row", "left").select(
            F.col("key").alias(key),
            "held_out",
            "n_tokens",
            both("known").cast("bigint").alias("n_known"),
            F.lit(total).cast("bigint").alias("train_tokens"),
            base.alias("base_score"),
            (base + both("weight")).alias("score"),
        )
        return stored(scores, "scores")
