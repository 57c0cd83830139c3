"""Exact search, benchmark passages, licence notices and archives."""

import base64
import hashlib
import math
import random
from collections import Counter

import numpy as np

from bourse.llm.decontamination import benchmark_passages
from bourse.llm.licenses import scan_licenses, signature_rules
from bourse.llm.top_k import integer_vectors, top_k
from bourse.llm.web_archives import arc_records, convert_to_warc, read_arc, read_warc
from tests.llm.conftest import prose


def test_top_k_equals_sorting_everything(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    rows += [(300 + i, [0.5] * 6) for i in range(40)] + [(400, None), (401, [1.0, None]), (402, [math.nan] * 6), (403, [math.inf] * 6), (404, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    vectors = integer_vectors(table)
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_k(vectors.where("id % 20 = 0"), vectors, 5).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows[:340]}
    want = set()
    for q in range(0, 340, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert found == want
    assert top_k(vectors.limit(0), vectors).count() == top_k(vectors, vectors.limit(0)).count() == 0
    few = vectors.where("id < 3")
    assert top_k(few, few).count() == 6


def test_planted_items_are_found_and_nothing_else(spark, odd_docs, no_docs):
    items = [(i, prose(1000 + i, 12 + 3 * i)) for i in range(20)] + [(90, None), (91, ""), (92, "ka lo")]
    docs = [(i, f"{prose(i, 300)} \"{items[i][1].upper() if i == 3 else items[i][1]}\", {prose(50 + i, 200)}") for i in range(20)]
    docs += [(100 + i, prose(2000 + i, 400)) for i in range(20)] + [(200, items[5][1]), (201, None), (202, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)} | {(200, 5)}
    assert benchmark_passages(no_docs, benchmark).count() == benchmark_passages(odd_docs, benchmark.limit(0)).count() == 0


def test_every_passage_that_plain_comparison_finds_is_found(spark):
    rng = random.Random(5)
    items = [(i, prose(3000 + i, 6 + i % 60)) for i in range(240)]
    docs = []
    for i, text in items:
        words = text.split()
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, " ".join([prose(4000 + i, 31 + i % 17), *words, prose(5000 + i, 40)])))
    bag = lambda words: Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
    want = {}
    for (i, text), (_, doc) in zip(items, docs):
        item, words = text.split(), doc.split()
        runs = [bag(words[k : k + len(item)]) for k in range(len(words) - len(item) + 1)]
        alike = max((run & bag(item)).total() / (run | bag(item)).total() for run in runs)
        if alike >= 0.8:
            want[i] = round(alike, 9)
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string"))
    assert {r.doc_id: round(r.similarity, 9) for r in found.collect() if r.doc_id == r.item_id} == want and len(want) > 80


def test_licence_rules(spark, no_docs):
    texts = {
        "Released under the MIT License.": ("", "mit"),
        "GNU Lesser General Public License v2.1": ("gpl", "gpl,lgpl-2.1"),
        "CC-BY-SA 4.0, cc by": ("cc-by", "cc-by,cc-by-sa"),
        "Licensed under the Apache License, Version 2.0": ("", "apache-2.0"),
        "All rights  reserved. ALL RIGHTS RESERVED": ("reserved", "reserved"),
        "committed": ("", ""), "": ("", ""), None: ("", ""),
    }
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, words int")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert [(found[i].base_labels, found[i].labels) for i in range(len(texts))] == list(texts.values())
    assert (found[4].n_words, found[4].n_base, found[4].first_word, found[4].last_word) == (6, 2, 0, 3)
    assert found[7].first_word is None and all(0 <= r.score <= 1 for r in found.values())
    assert all(keyword in pattern.replace("licen[cs]e", "license") for _, _, _, keyword, pattern, _ in signature_rules())
    assert scan_licenses(no_docs).count() == 0


def test_licence_families_have_labels_of_their_own(spark):
    texts = {
        "Distributed under the CeCILL-B license": "cecill-b", "University of Illinois/NCSA Open Source License": "ncsa",
        "Academic Free License v3.0": "afl-3.0", "the Open Software License": "osl", "Zope Public License": "zpl",
        "W3C Software Notice and License": "w3c", "LaTeX Project Public Licence": "lppl", "Alle Rechte vorbehalten.": "reserved",
        "Tous droits réservés": "reserved", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "an open software project": "",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_archives_come_back_whole(spark, scratch):
    bodies = [b"same", b"own\r\n\r\nWARC/1.1\r\n", b"same", b"", b"same", b""]
    block = lambda body: b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + body
    record = lambda i, body, more: f"http://a/{i} 1.2.3.4 2001010100000{i} text/html {more}{len(block(body))}\n".encode() + block(body) + b"\n"
    head = lambda version: f"filedesc://x 0 2001 text/plain {len(version)}\n".encode() + version
    one = head(b"1 0 X\nURL IP-address Archive-date Content-type Archive-length\n\n") + b"".join(record(i, b, "") for i, b in enumerate(bodies[:3]))
    two = head(b"2 0 X\nlonger record lines\n\n") + b"broken line\n" + b"".join(record(i + 3, b, "200 - - 0 x ") for i, b in enumerate(bodies[3:]))
    assert [len(list(arc_records(x))) for x in (one, two, b"")] == [3, 3, 0]
    convert_to_warc(read_arc(spark.createDataFrame([(one,), (two,), (None,)], "content binary")), f"{scratch}/warc")
    rows = {r.uri[-1]: r for r in read_warc(spark, f"{scratch}/warc").collect()}
    for i, body in enumerate(bodies):
        last = max(k for k, other in enumerate(bodies) if other == body)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want = (len(body), digest, "response" if i == last else "revisit", None if i == last else f"http://a/{last}")
        r = rows[str(i)]
        assert (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to_uri) == want
