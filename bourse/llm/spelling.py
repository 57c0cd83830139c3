"""Spelling variants: words one error apart, grouped under the form that is much more frequent.

Two words that differ by one inserted, deleted or replaced letter agree in either
their first or their second half. Each word is therefore looked up twice, with one
half matched exactly and one error allowed across the other, in a word index that
is read leftwards for one half and, over reversed words, rightwards for the other.
Every search starts at a word's end, so neither direction has to hand its interval
to the other. Words meet in a shard by the half that they must share.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.fm_index import WordIndex, one_error_apart
from bourse.llm.stored import stored
from bourse.operators.joins import bounded_broadcast

# Latin-1 bytes: A-Z in lower case, other letters as they are, all else a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
PIECE = 1 << 22
ROWS = 1 << 17

# Letters of the words that one task indexes at once.
SHARD_LETTERS = 1 << 19


def _text_words(text: str | None, min_chars: int) -> Counter:
    """How often each word occurs. Long texts are cut between words, so only their vocabulary is held."""
    letters = (text or "").encode("latin-1", "replace").translate(LETTERS)
    found: Counter = Counter()
    at = 0
    while at < len(letters):
        end = letters.find(b" ", at + PIECE)
        end = len(letters) if end < 0 else end
        found.update(w for w in letters[at:end].split() if len(w) >= min_chars)
        at = end
    return found


def document_words(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 1) -> DataFrame:
    """The distinct words of every document with their number: columns ``key``, word and n.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower
    case. Those shorter than ``min_chars`` are left out. A NULL text has none.
    """

    def run(batches):
        names = [key, "word", "n"]
        for batch in batches:
            owners, words, counts = [], [], []
            for i, value in enumerate(batch.column(1)):
                found = _text_words(value.as_py(), min_chars)
                owners.append((i, len(found)))
                words += found
                counts += found.values()
                if len(words) >= ROWS or i == batch.num_rows - 1:
                    rows, times = zip(*owners)
                    texts = b" ".join(words).decode("latin-1").split(" ") if words else []
                    columns = [batch.column(0).take(pa.array(np.repeat(rows, times))), pa.array(texts, pa.string()), pa.array(counts, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    owners, words, counts = [], [], []

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, word string, n bigint")


def _exact_half(length: Column) -> Column:
    """Letters at a word's end that must match: the longer half as written, the shorter one reversed."""
    return F.floor((length + F.when(F.col("side") == 0, 1).otherwise(0)) / 2).cast("int")


def _search_rows(vocabulary: DataFrame) -> DataFrame:
    """Every word once for each half by which a word one error away may look for it, dealt into shards.

    ``asks`` marks the row that looks for others, ``member`` rows to be found. The
    words under a half that very many share are spread over several shards, and
    those that look for them go to each.
    """
    length = F.length("word")
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("text")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))
    )
    halves = F.array_distinct(F.array(*(_exact_half(length + more) for more in (-1, 0, 1))))
    rows = vocabulary.select("word", "n", F.inline(sides)).withColumn("exact", F.explode(halves))
    rows = rows.withColumn("asks", F.col("exact") == _exact_half(length))
    rows = rows.withColumn("half", F.xxhash64("side", F.right("text", F.col("exact"))))

    load = stored(rows.groupBy("half").agg(F.sum(length + 1).alias("letters"), F.count("*").alias("words")), "word-halves")
    shards = (load.agg(F.sum("letters")).first()[0] or 0) // (2 * SHARD_LETTERS) + 1
    parts = F.least(F.ceil(F.col("letters") / SHARD_LETTERS), "words")
    hot = load.where(F.col("letters") > SHARD_LETTERS).select("half", parts.alias("parts"))
    rows = rows.join(bounded_broadcast(hot, hot.count()), "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("word"), "parts"))
    visited = F.when(F.col("asks"), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).otherwise(F.array("own"))
    rows = rows.withColumn("part", F.explode(visited))
    shard = F.pmod(F.xxhash64("half", "part"), F.lit(shards)) * 2 + F.col("side")
    return rows.select(shard.alias("shard"), "side", "text", "n", "exact", "asks", (F.col("part") == F.col("own")).alias("member"))


def _near_words(table: pa.Table) -> pa.Table:
    """Within a shard: each word's near words counted, with the most frequent of them."""
    backwards = table.column("side")[0].as_py() == 1
    members, asking = table.filter(table.column("member")), table.filter(table.column("asks"))
    texts = members.column("text").to_pylist()
    words = sorted(set(texts))
    number = {w: i for i, w in enumerate(words)}
    member = np.array([number[t] for t in texts], np.int64)
    n = np.zeros(len(words), np.int64)
    n[member] = members.column("n").to_numpy()

    queries = dict(zip(asking.column("text").to_pylist(), asking.column("exact").to_pylist()))
    exact = np.array(list(queries.values()), np.int64)
    queries = list(queries)
    query, near = one_error_apart(WordIndex(words), queries, exact)
    # A word that is here for another half is found in the shard of the shared one.
    longest = max([0, *exact.tolist(), *members.column("exact").to_pylist()]) + 1
    listed = np.isin(near * longest + exact[query], member * longest + members.column("exact").to_numpy())
    if backwards:
        # Words that also share the other half are found by that one.
        rest = [q[: len(q) - e] for q, e in zip(queries, exact.tolist())]
        listed &= np.array([not words[w].startswith(rest[q]) for q, w in zip(query.tolist(), near.tolist())], bool)
    query, near = query[listed], near[listed]

    spelled = [w[::-1] for w in words] if backwards else words
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=spelled.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], query))
    query, near = query[order], near[order]
    asked, first, times = np.unique(query, return_index=True, return_counts=True)
    best = near[first]
    return pa.table({
        "word": pa.array([queries[q][::-1] if backwards else queries[q] for q in asked.tolist()], pa.string()),
        "n_near": pa.array(times, pa.int64()),
        "form": pa.array([spelled[b] for b in best.tolist()], pa.string()),
        "form_n": pa.array(n[best]),
    })


def _roots(forms: DataFrame) -> DataFrame:
    """Each word's last form, reached by doubling the steps taken; a form is more frequent, so there is no circle."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(bounded_broadcast(onward, onward.count()), "root", "left")
        links = stored(links.select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, ratio: float = 2) -> DataFrame:
    """Words one error apart, and for each the much more frequent form it stands for.

    ``words`` has columns word and n; the numbers of a word add up, rows with a
    NULL in either count for nothing. Words of at least ``min_chars`` letters and
    ``min_count`` occurrences take part. Returns for each: word; n; n_near, the
    words that differ from it by exactly one letter inserted, deleted or replaced;
    form, the most frequent of them (ties: the first in code-point order) if it
    occurs at least ``ratio`` times as often, and its number form_n; and root, the
    last form reached from form to form, or the word itself.
    """
    counts = words.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = stored(counts.where((F.col("n") >= min_count) & (F.length("word") >= min_chars)), "vocabulary")
    found = _search_rows(vocabulary).groupBy("shard").applyInArrow(_near_words, "word string, n_near bigint, form string, form_n bigint")
    every = vocabulary.withColumn("n_near", F.lit(0).cast("bigint")).unionByName(found, allowMissingColumns=True)
    best = F.when(F.col("form").isNotNull(), F.struct(-F.col("form_n"), "form"))
    near = every.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min_by(F.struct("form", "form_n"), best).alias("best"))
    better = F.col("best.form_n") >= F.col("n") * ratio
    near = near.select("word", "n", "n_near", *(F.when(better, F.col(f"best.{c}")).alias(c) for c in ("form", "form_n")))
    near = stored(near, "near-words")
    roots = _roots(near.where("form is not null"))
    near = near.join(bounded_broadcast(roots, roots.count()), "word", "left")
    return near.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
