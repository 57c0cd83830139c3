"""Text quality from an n-gram model of trusted text.

Interpolated modified Kneser-Ney models over bytes are trained on documents
labelled as good. Every document gets its perplexity under a model that has not
seen it; those outside the range that trusted documents of the same language keep
to are rejected: a high value means unfamiliar text, a very low one repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.stored import stored
from bourse.llm.suffix_automaton import END, SuffixAutomaton, context_lengths, count_matrix, parents
from bourse.llm.words import slices, text_bytes, tidy
from bourse.operators.joins import bounded_broadcast

QUANTILE_ACCURACY = 100_000


@dataclass(frozen=True)
class QualityRule:
    """Training and decision parameters.

    ``training_docs`` bounds the trusted documents that train the two models. A
    document's limits are the quantiles ``low`` and ``high`` of all trusted
    documents of its language, widened by ``slack``; fewer than ``least_docs``
    are too few to set limits alone. Short texts are judged as if followed by
    ``steadying`` bytes of typical text.
    """

    order: int = 5
    training_docs: int = 6000
    low: float = 0.002
    high: float = 0.998
    slack: float = 1.03
    steadying: int = 200
    least_docs: int = 30


def _lines_joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text with its line feeds as vertical tabs and one line feed at its end, and where each ends."""
    data, offsets = text_bytes(texts)
    ends = offsets[1:] + np.arange(1, len(offsets))
    out = np.full(len(data) + len(ends), END, np.uint8)
    inside = np.ones(len(out), bool)
    inside[ends - 1] = False
    out[inside] = np.where(data == END, 0x0B, data)
    return out, ends


def _grams(text: str, order: int):
    """Counts of byte runs of the model's order in each slice of the texts."""

    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                data, _ = _lines_joined(part.column(text))
                padded = np.concatenate([np.full(order - 1, END, np.uint8), data]).astype(np.int64)
                found = pa.array(sum(padded[order - 1 - back : len(padded) - back] << 8 * back for back in range(order))).value_counts()
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["code", "n"])

    return run


def _continuations(grams: DataFrame, order: int) -> pd.DataFrame:
    """Next-byte counts by context: occurrences for the longest contexts, distinct preceding bytes for shorter ones."""
    level, longer = [], grams
    for length in range(order - 1, -1, -1):
        marked = F.shiftright("code", 8).bitwiseOR(F.lit(1 << 8 * length)).alias("context")
        level.append(longer.select(marked, F.col("code").bitwiseAND(255).alias("next"), "n"))
        longer = longer.groupBy(F.col("code").bitwiseAND((1 << 8 * length) - 1).alias("code")).agg(F.count("*").alias("n"))
    found = level[0]
    for more in level[1:]:
        found = found.unionByName(more)
    return found.toArrow().to_pandas()


def build_model(pairs: pd.DataFrame, order: int) -> SuffixAutomaton:
    """Interpolated modified Kneser-Ney probabilities of every byte after every context seen in training."""
    contexts, counts, column = count_matrix(pairs)
    lengths, up = context_lengths(contexts), parents(contexts)
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    probs = np.full_like(counts, 1 / 256)
    for length in range(order):
        at = np.flatnonzero(lengths == length)
        n = counts[at]
        times = [max(int((n == k).sum()), 1) for k in range(1, 5)]
        share = times[0] / (times[0] + 2 * times[1])
        cut = np.array([0, *(min(max(k - (k + 1) * share * times[k] / times[k - 1], 0.1), k) for k in (1, 2, 3))])
        cuts = cut[np.minimum(n, 3).astype(int)]
        lower = probs[up[at]] if length else probs[at]
        probs[at] = (n - cuts + cuts.sum(axis=1, keepdims=True) * lower) / total[at]
        probs[at[counts[at].sum(axis=1) == 0]] = 1 / 256
    return SuffixAutomaton(contexts, np.log10(probs), column)


def _perplexities(model, columns: list[str], text: str):
    def run(batches):
        for batch in batches:
            for part in slices(batch, text):
                data, ends = _lines_joined(part.column(text))
                kept = part.select(columns)
                kept = kept.append_column("log10_sum", pa.array(model.value.log10_sums(data, ends)))
                yield kept.append_column("bytes", pa.array(np.diff(np.concatenate([[0], ends]))))

    return run


def judge_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule(), key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Every document with its ``perplexity`` per byte, its language's ``lowest`` and ``highest``, and ``accepted``.

    ``trusted`` holds the keys of documents known to be good. A fixed sample of
    them, by hash of the key, trains two models, one on each half of the hashes.
    Every document is judged by the model of the other half, which has not seen
    it, so all trusted documents can set the limits. Languages without trusted
    documents, and NULL ones, get the limits of all together; those with few get
    limits wide enough for all together and for their own. NULL and empty texts
    have no perplexity and are rejected. With fewer than ``least_docs`` trusted
    documents in all, every text that is not empty is accepted.
    """
    context = docs.sparkSession.sparkContext
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    half = F.pmod(F.coalesce(F.xxhash64("key"), F.lit(0)), F.lit(2))
    keys = stored(trusted.select(F.col(key).alias("key")).where("key is not null").distinct(), "trusted-keys")
    chosen = stored(keys.orderBy(F.xxhash64("key"), "key").limit(rule.training_docs), "training-keys")
    known = rows.join(F.broadcast(chosen), "key").select("text", half.cast("int").alias("half"))
    known = stored(known, "training-texts")

    kind = docs.schema[key].dataType.simpleString()
    judged = []
    for number in (0, 1):
        grams = known.where(F.col("half") != number).select("text").mapInArrow(tidy(_grams("text", rule.order)), "code bigint, n bigint")
        grams = stored(grams.groupBy("code").agg(F.sum("n").alias("n")), "training-grams")
        model = context.broadcast(build_model(_continuations(grams, rule.order), rule.order))
        judged.append(
            rows.where(half == number).mapInArrow(
                tidy(_perplexities(model, ["key", "lang"], "text")), f"key {kind}, lang string, log10_sum double, bytes bigint"
            )
        )
    judged = stored(judged[0].unionByName(judged[1]), "judged-texts")

    good = judged.where("bytes > 1").join(bounded_broadcast(keys, keys.count(), 2_000_000), "key", "left_semi")
    typical = good.agg(F.sum("log10_sum") / F.sum("bytes")).first()[0] or 0.0
    steadied = F.pow(F.lit(10.0), -(F.col("log10_sum") + rule.steadying * typical) / (F.col("bytes") + rule.steadying))
    quantile = lambda share: F.percentile_approx("perplexity", F.lit(share), F.lit(QUANTILE_ACCURACY))
    limits = lambda df: df.agg(
        F.count("*").alias("n"), (quantile(rule.low) / rule.slack).alias("lowest"), (quantile(rule.high) * rule.slack).alias("highest")
    )
    good = good.withColumn("perplexity", steadied)
    overall = limits(good).first()
    enough = overall["n"] >= rule.least_docs
    least, most = (F.lit(overall["lowest"]), F.lit(overall["highest"])) if enough else (F.lit(0.0), F.lit(float("inf")))
    few = F.col("n") < rule.least_docs
    by_lang = limits(good.groupBy("lang")).select(
        "lang",
        F.when(few, F.least("lowest", least)).otherwise(F.col("lowest")).alias("lowest"),
        F.when(few, F.greatest("highest", most)).otherwise(F.col("highest")).alias("highest"),
    )
    judged = judged.withColumn("perplexity", F.when(F.col("bytes") > 1, steadied)).join(F.broadcast(by_lang), "lang", "left")
    lowest, highest = F.coalesce("lowest", least), F.coalesce("highest", most)
    accepted = F.coalesce(F.col("perplexity").between(lowest, highest), F.lit(False))
    return judged.select(
        F.col("key").alias(key), F.col("lang").alias(lang), "perplexity", lowest.alias("lowest"), highest.alias("highest"), accepted.alias("accepted")
    )
