"""Own encoders against the public tokenizer libraries."""

import base64
import hashlib
import os

import pytest
import tiktoken
from tokenizers import Tokenizer

from bourse.llm.byte_bpe import ByteBpe, encode_documents, round_trip_digests
from bourse.llm.jobs import tokenizer_file
from bourse.llm.word_bpe import count_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTES, WORDS = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    with open(BYTES, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_digests_equal_the_library(odd_docs, odd_texts, library):
    sha = lambda data: hashlib.sha256(data).hexdigest()
    found = {r.doc_id: r for r in round_trip_digests(odd_docs, BYTES).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode_ordinary(text or "")
        want = (len(ids), sha(" ".join(map(str, ids)).encode()), sha((text or "").encode()), True)
        assert tuple(found[i])[1:] == want


def test_ids_join_all_columns(odd_docs, odd_texts, library):
    rows = encode_documents(odd_docs, BYTES).collect()
    assert all(r.token_ids == library.encode_ordinary(r.text or "") for r in rows)
    assert len(rows) == len(odd_texts)


def test_decoder_holds_back_unfinished_characters():
    coder = ByteBpe(BYTES)
    ids = coder.encode(["a 漢字😀"])[0]
    parts = list(coder.decode(ids[i : i + 1] for i in range(len(ids))))
    assert "".join(text for _, text in parts) == "a 漢字😀"
    assert not any("�" in text for _, text in parts)


def test_counts_equal_the_library(odd_docs, odd_texts):
    tokenizer = Tokenizer.from_file(WORDS)
    texts = {i: t or "" for i, t in enumerate(odd_texts)}
    for r in count_tokens(odd_docs, WORDS, 2048).collect():
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_restarted_transducer_gives_the_same_tokens(odd_texts, library):
    coder = ByteBpe(BYTES)
    coder._transducer._max_states = 50
    for text in filter(None, odd_texts):
        assert coder.encode([text])[0].tolist() == library.encode_ordinary(text)


def test_empty_tables(no_docs):
    assert round_trip_digests(no_docs, BYTES).count() == count_tokens(no_docs, WORDS, 1).count() == 0
