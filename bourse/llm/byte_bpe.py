"""Byte-level BPE encoding and decoding of whole texts.

Words are read by a merge transducer; the tokens of a piece are traced back from
its end once it is read, so a piece is held whole. Decoding feeds token bytes to an incremental
UTF-8 decoder, which holds back a character until its last byte has come.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from bourse.llm.merge_transducer import MergeTransducer
from bourse.llm.text_pieces import pieces_with_spaces
from bourse.llm.words import slices, span_hashes, tidy

RESULT = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, round_trip boolean"


class ByteBpe:
    """Encoder and decoder for a rank file: one line per token, its base64 bytes and its id."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.spelled = {rank: str(rank) for rank in self.token_bytes}
        tokens = {tuple(token): rank for token, rank in ranks.items()}
        self._transducer = MergeTransducer(tokens, lambda a, b: tokens.get(a + b))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        data = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
        starts, lengths, text = pieces_with_spaces(texts)
        _, first, which = np.unique(span_hashes(data, starts, lengths), return_index=True, return_inverse=True)
        order = np.argsort(first)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        first, which = first[order], place[which]
        begin, size = starts[first], lengths[first]
        last, _ = self._transducer.run(data, begin, size)
        ids, after = self._transducer.tokens(last, begin, size)
        upto = np.concatenate([[0], np.searchsorted(after, begin + size, side="right")])
        n = np.diff(upto)[which]
        every = ids[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - upto[:-1][which], n)]
        per_text = np.bincount(text, n, minlength=len(texts)).astype(np.int64)
        return np.split(every, np.cumsum(per_text)[:-1])

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[tuple[bytes, str]]:
        """Bytes and text of a stream of token id arrays; bytes that are no UTF-8 become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for some in ids:
            piece = b"".join(map(self.token_bytes.__getitem__, some.tolist()))
            yield piece, decoder.decode(piece)
        yield b"", decoder.decode(b"", final=True)


@cache
def byte_bpe(rank_file: str) -> ByteBpe:
    """The process's encoder for a rank file."""
    return ByteBpe(rank_file)


def _digests(coder: ByteBpe, text: str, ids: np.ndarray) -> tuple[int, str, str, bool]:
    spelled, decoded, seen = hashlib.sha256(), hashlib.sha256(), 0
    same = True
    parts = [ids[i : i + 65536] for i in range(0, len(ids), 65536)]
    for i, part in enumerate(parts):
        spelled.update((" " * (i > 0) + " ".join(map(coder.spelled.__getitem__, part.tolist()))).encode())
    for piece, shown in coder.decode(parts):
        decoded.update(piece)
        same &= text.startswith(shown, seen)
        seen += len(shown)
    return len(ids), spelled.hexdigest(), decoded.hexdigest(), same and seen == len(text)


def encode_documents(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with an array column of token ids; NULL texts count as empty and give no ids.

    Each task has an encoder of its own, which goes with it: its states take 100 MB
    that a worker would otherwise keep from the stages after this one.
    """

    def encode(batches):
        coder = ByteBpe(rank_file)
        for batch in batches:
            for part in slices(batch, text, 1 << 20):
                found = coder.encode([t or "" for t in part.column(text).to_pylist()])
                yield part.append_column(ids, pa.array(found, pa.list_(pa.int32())))

    docs = docs.drop(ids)
    return docs.mapInArrow(tidy(encode), StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))]))


def round_trip_digests(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes every text, decodes the ids again and returns digests of both.

    One row per document: the key, the number of tokens, the SHA-256 of the
    decimal ids joined by blanks, the SHA-256 of the decoded bytes, and whether
    the decoded text equals the original. NULL texts count as empty.
    """

    def digest(batches):
        coder = byte_bpe(rank_file)
        for batch in batches:
            for part in slices(batch, text):
                texts = [t or "" for t in part.column(text).to_pylist()]
                rows = [_digests(coder, t, i) for t, i in zip(texts, coder.encode(texts))]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), *map(pa.array, zip(*rows))],
                    [key, "n_tokens", "ids_sha256", "decoded_sha256", "round_trip"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(digest, f"`{key}` {kind}, {RESULT}")
