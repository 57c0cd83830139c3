"""Token counts of whole texts for a lower-casing BPE vocabulary with word ends.

The merges are compiled into a deterministic transducer whose transitions carry
the number of tokens they add, so counting needs no token ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.merge_transducer import MergeTransducer
from bourse.llm.text_pieces import pieces_without_spaces
from bourse.llm.words import slices, span_hashes

WORD_END = 256


def _byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordBpe:
    """Counts tokens for a tokenizer file with NFC and lower-case normalisation and ``</w>`` word ends."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            spec = json.load(file)
        letters, end = _byte_letters(), spec["model"]["end_of_word_suffix"]

        def symbols(token: str) -> tuple[int, ...]:
            plain = token.removesuffix(end)
            values = [letters[c] for c in plain]
            return (*values[:-1], values[-1] + WORD_END * (plain != token))

        added = {t["content"] for t in spec["added_tokens"]}
        tokens = {symbols(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(spec["model"]["merges"])}
        self._transducer = MergeTransducer(tokens, lambda a, b: ranks.get((a, b)), counting=True)
        self._added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; added tokens spelled out in a text count as one each."""
        total = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            between = self._added.split(text) if "<" in text else [text]
            total[i] = len(between) - 1
            parts += [unicodedata.normalize("NFC", p).replace("Σ", "σ").lower() for p in between]
            owner += [i] * len(between)
        data = np.frombuffer("\n".join([*parts, ""]).encode(), np.uint8)
        starts, lengths, part = pieces_without_spaces(parts)
        if len(starts):
            _, first, which = np.unique(span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
            symbols = data.astype(np.int16)
            symbols[starts + lengths - 1] += WORD_END
            _, tokens = self._transducer.run(symbols, starts[first], lengths[first])
            total += np.bincount(np.array(owner)[part], tokens[which], minlength=len(texts)).astype(np.int64)
        return total


@cache
def word_bpe(tokenizer_file: str) -> WordBpe:
    """The process's counter for a tokenizer file."""
    return WordBpe(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its UTF-8 bytes, its tokens, and whether they exceed ``limit``. NULL texts count as empty."""

    def count(batches):
        counter = word_bpe(tokenizer_file)
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).fill_null("")
                counts = counter.count(texts.to_pylist())
                sizes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), sizes, pa.array(counts), pa.array(counts > limit)],
                    [key, "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    return docs.select(F.col(key), F.col(text)).mapInArrow(count, schema)
