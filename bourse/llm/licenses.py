"""Finds licence notices with ordered signature rules, in DataFrame expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.license_signatures import BASE_PHRASES, SIGNATURES

WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def signature_rules() -> list[tuple[str, int, float, str, str, bool]]:
    """All rules as (label, priority, confidence, keyword, pattern, base); base phrases come first and outrank all."""
    base = [(label, 1000, 0.9, phrase.split()[-1] if phrase != "cc by" else "cc", phrase, True) for phrase, label in BASE_PHRASES.items()]
    parts = (line.split(" ", 4) for line in SIGNATURES.strip().splitlines())
    return base + [(label, int(priority), float(sure), word, pattern, False) for label, priority, sure, word, pattern in parts]


def _keywords() -> list[str]:
    """Keywords of all rules without those that hold another one."""
    words = {rule[3] for rule in signature_rules()}
    return sorted(w for w in words if not any(v != w and v in w for v in words))


def _found(words: Column) -> Column:
    """The rules that match, each with its matches and the text between them."""

    def rule(label, priority, sure, keyword, pattern, base):
        whole = F.lit(f"(?<= ){pattern}(?= )")
        hits = F.struct(
            F.lit(label).alias("label"), F.lit(priority).alias("priority"), F.lit(sure).alias("sure"), F.lit(base).alias("base"),
            F.regexp_extract_all(words, whole, F.lit(0)).alias("hits"), F.split(words, f"(?<= ){pattern}(?= )", -1).alias("between"),
        )
        return F.when(words.contains(keyword) & words.rlike(f"(?<= ){pattern}(?= )"), hits)

    return F.array_compact(F.array(*(rule(*r) for r in signature_rules())))


def _places(rule: Column) -> Column:
    """A rule's matches as stretches [start, end) of the text."""
    length = lambda parts: F.aggregate(parts, F.lit(0), lambda total, part: total + F.length(part))

    def place(hit: Column, k: Column) -> Column:
        start = length(F.slice(rule["between"], F.lit(1), k + 1)) + length(F.slice(rule["hits"], F.lit(1), k))
        return F.struct(
            start.alias("start"), (start + F.length(hit)).alias("end"),
            *(rule[c].alias(c) for c in ("label", "priority", "sure", "base")),
        )

    return F.transform(rule["hits"], place)


def _outranked(one: Column, other: Column) -> Column:
    """Whether ``one`` lies within ``other`` and gives way to it."""
    inside = (other["start"] <= one["start"]) & (one["end"] <= other["end"])
    longer = other["end"] - other["start"] > one["end"] - one["start"]
    return inside & ((other["priority"] > one["priority"]) | ((other["priority"] == one["priority"]) & longer))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its licence notices.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. Returns the key, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (the first and last of those places, counted
    in words from 0, else NULL), ``base_labels`` and ``labels`` (distinct, sorted,
    comma-joined) and ``score``, the highest confidence of a notice. A NULL or
    empty text has no words and no labels.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    folded = F.lower(plain)
    likely = F.lit(False)
    for keyword in _keywords():
        likely = likely | folded.contains(keyword)
    rows = docs.select(F.col(key).alias("key"), F.size(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))).cast("bigint").alias("n_words"), F.when(likely, plain).alias("text"))

    once = lambda df, name, value: df.select("*", F.explode(F.array(value)).alias(name))
    spaced = F.regexp_replace(F.translate("text", UPPER, LOWER), r"[^0-9a-z\x{80}-\x{10FFFF}]+", " ")
    rows = once(rows, "words", F.when(F.col("text").isNotNull(), F.concat(F.lit(" "), F.btrim(spaced), F.lit(" ")))).drop("text")
    rows = once(rows, "rules", F.when(F.col("words").isNotNull(), _found(F.col("words"))))
    rows = once(rows, "places", F.coalesce(F.flatten(F.transform("rules", _places)), F.array().cast("array<struct<start:int,end:int,label:string,priority:int,sure:double,base:boolean>>")))
    kept = F.filter("places", lambda one: one["base"] | ~F.exists("places", lambda other: _outranked(one, other)))
    rows = once(rows, "kept", kept)

    base = F.filter("kept", lambda place: place["base"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    before = lambda start: F.substring("words", F.lit(1), start)
    word = lambda start: (F.length(before(start)) - F.length(F.replace(before(start), F.lit(" "), F.lit(""))) - 1).cast("bigint")
    starts = F.transform(base, lambda p: p["start"])
    return rows.select(
        F.col("key").alias(key),
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        word(F.array_min(starts)).alias("first_word"),
        word(F.array_max(starts)).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("kept")).alias("labels"),
        F.coalesce(F.array_max(F.transform("kept", lambda p: p["sure"])), F.lit(0.0)).alias("score"),
    )
