"""Corpus operators on small rows made up here, odd ones included, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_lifecycle.llm.chat import format_chats, learned_text, read_chats
from retail_lifecycle.llm.licenses import find_licenses
from retail_lifecycle.llm.near_duplicates import MinHash, _between, drop_near_duplicates, find_groups
from retail_lifecycle.llm.neighbours import nearest
from retail_lifecycle.llm.packing import best_fit, least_sequences, pack, repack, token_pieces
from retail_lifecycle.llm.quality import fit_quality, held_out, score_quality
from retail_lifecycle.llm.repeats import remove_repeats
from retail_lifecycle.llm.tokens import tokenizer_path
from retail_lifecycle.llm.warc import read_records, url_key, write_archives
from retail_lifecycle.llm.wavelet import TokenFile, WaveletMatrix, read_token_files, token_file, write_token_files

DOCS = "doc_id long, text string, n_words string"
ODD = [(90, None, "x"), (91, "", "x"), (92, " \n ", None), (93, "one", "x"), (None, "no id at all", "x")]


def numbered(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def test_near_duplicates(spark):
    docs = [(5, numbered(0, 100), "a"), (3, numbered(0, 98).upper(), "a"), (8, numbered(2, 100), "a"), (1, numbered(50, 150), "a"), (9, "One", "a"), *ODD]
    frame = spark.createDataFrame(docs, DOCS)
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in find_groups(frame, MinHash(shingle=4)).collect()}
    assert rows == {5: (97, 3), 3: (95, 3), 8: (95, 3), 1: (97, 1), 9: (1, 9), 93: (1, 9), 90: (0, 90), 91: (0, 91), 92: (0, 92), None: (1, None)}
    kept = drop_near_duplicates(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {3, 1, 9, 90, 91, 92, None}
    assert find_groups(frame.limit(0)).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_equal_comparing_all(spark, seed):
    rng, docs = random.Random(seed), []
    for group in range(40):
        own = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([1, 3, 12, 60, 200]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(own)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(50)}"
            docs.append((len(docs), " ".join(copy)))
    # Unlike texts under one id, and texts without an id, are documents of their own.
    docs += [(3, docs[20][1]), (3, docs[60][1] + " y"), (None, docs[9][1] + " z"), (None, docs[30][1])]
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} for w in (text.lower().split() for _, text in docs)]
    least = [d for d, _ in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            known = [x for x in (least[i], least[j]) if x is not None]
            if known and (least[i], least[j]) != (min(known),) * 2:
                least[i] = least[j] = min(known)
                changed = True
    found = find_groups(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), MinHash(shingle=4)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == Counter((d, len(s), c) for (d, _), s, c in zip(docs, sets, least, strict=True))


def test_near_duplicate_blocks_are_bounded_and_whole(spark):
    nodes = spark.range(300).selectExpr("0L main", "id node", "if(id < 100, 0L, id) component")

    def pairs(left, right):
        assert max(left.num_rows, right.num_rows) <= 60
        a, b = (x.column("node").to_numpy() for x in (left, right))
        return pa.table({"a": np.repeat(a, len(b)), "b": np.tile(b, len(a))})

    found = _between(nodes, 30).applyInArrow(pairs, "a long, b long")
    assert found.count() == found.distinct().count() == 200 * 300


def test_repeated_passages(spark):
    docs = [(1, f"a  {numbered(0, 30)}", "a"), (2, f"b\n{numbered(5, 25)} c", "a"), (3, numbered(0, 19), "a"), (4, f"{numbered(40, 60)} {numbered(40, 60)}", "a"), *ODD]
    frame = spark.createDataFrame(docs, DOCS)
    cleaned, (total, gone) = remove_repeats(frame)
    rows = {r.doc_id: r for r in cleaned.collect()}
    assert {k: (r[total], r[gone]) for k, r in rows.items() if k in (1, 2, 3, 4, 90, 92, None)} == {1: (31, 0), 2: (22, 20), 3: (19, 0), 4: (40, 20), 90: (0, 0), 92: (0, 0), None: (4, 0)}
    assert rows[2]["text"] == "b\nc" and rows[4]["text"].split() == numbered(40, 60).split() and rows[1]["text"] == docs[0][1]
    assert remove_repeats(frame.limit(0))[0].count() == 0


def test_packing(spark):
    tokenizer = Tokenizer.from_file(path := tokenizer_path("word_bpe_49k.json"))
    docs = [(i, numbered(0, 3 * i), "a") for i in range(40)] + ODD
    pieces = token_pieces(spark.createDataFrame(docs, DOCS), path, capacity=64)
    placed = pack(pieces, capacity=64, group_pieces=40).collect()
    ids, sequences = defaultdict(dict), defaultdict(list)
    for r in placed:
        ids[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {k: sum((v[i] for i in sorted(v)), []) for k, v in ids.items()} == {d: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for d, t, _ in docs}
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert pack(pieces.limit(0)).count() == 0


def test_bound_and_best_fit():
    assert least_sequences(np.array([6, 6, 6]), 10) == 3 and least_sequences(np.array([5, 5, 5]), 10) == 2
    sequence, offset, left = best_fit(np.array([3, 7, 6, 4]), 10)
    assert len(left) == 2 and left.sum() == 0 and sorted(offset) == [0, 0, 6, 7]


def test_exchanges_reach_the_bound():
    # Best-fit decreasing puts 4 with 5 first, and then needs a sequence more than the bound.
    lengths = np.array([5, 4, 3, 3, 3, 2] * 40 + [1] * 0)
    before = best_fit(lengths, 10)
    sequence, offset, left = repack(lengths, 10, *before, taken=5)
    assert least_sequences(lengths, 10) <= len(left) <= len(before[2])
    for k in range(len(left)):
        own = np.flatnonzero(sequence == k)
        order = own[np.argsort(offset[own])]
        assert offset[order].tolist() == [0, *np.cumsum(lengths[order])[:-1]] and lengths[own].sum() == 10 - left[k]


def test_archives(spark):
    pages = [(4, "http://b.example.org/x", "same"), (2, "http://a.example.org/y?q=1#z", "same"), (7, None, None), (8, "no url\n", ""), (9, "http://a.example.org/y?q=1", "é"), (9, "http://a.example.org/y?q=1", "é")]
    index = write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), "2024-01-01T00:00:00Z")
    rows = read_records(index.captures()).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows if r.page_id < 9) == [(2, "response", None, 4), (4, "revisit", 2, 4), (7, "response", None, 0), (8, "revisit", 7, 0)]
    found = index.lookup(spark.createDataFrame([("https://A.example.org/y?q=1",), ("http://none.example/",)], "url string"))
    assert sorted(r.page_id for r in found.collect()) == [2, 9, 9]
    assert url_key("http://u@www.Example.org:80/a?b#c") == "org,example,www)/a?b"


def test_token_files(spark):
    rng = np.random.default_rng(1)
    values = rng.integers(0, 11, 700)
    matrix = WaveletMatrix.of(values.astype(np.uint32), 4)
    assert matrix.decode().tolist() == values.tolist() == [matrix.access(i) for i in range(700)]
    places = np.flatnonzero(values == 5)
    assert matrix.rank(5, 600, 100) == np.count_nonzero(values[100:600] == 5) and matrix.select(5, 7) == places[7] and matrix.select(5, 700) == -1
    docs = [(i, numbered(0, i), "a") for i in range(20, 0, -1)] + [(0, "zero", "a"), *ODD]
    files = write_token_files(spark.createDataFrame(docs, DOCS), path := tokenizer_path("byte_bpe_50k.json"), shard_tokens=50)
    tokenizer, at = Tokenizer.from_file(path), 0
    for row, (doc_id, text, _) in zip(sorted(read_token_files(files).collect(), key=lambda r: r.start), sorted(docs, key=lambda d: -1 if d[0] is None else d[0]), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, expected)
        at += len(expected)


def test_chats(spark):
    hard = r"\### Assistant: </turn> #### \\ ok" + "</turn>\n"
    turns = [(1, 1, "assistant", hard), (1, 0, "user", hard), (2, 0, "assistant", "first"), (3, 0, None, None), (3, 1, "a: b", "x"), (3, 1, "a: b", "x"), (None, 0, "User", "y")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: r for r in chats.select("conv_id", "valid", read_chats(F.col("formatted")).alias("turns"), learned_text(F.col("segments")).alias("learned")).collect()}
    assert [tuple(t) for t in rows[1].turns] == [("user", hard), ("assistant", hard)] and rows[1].learned == hard and rows[1].valid
    assert [tuple(t) for t in rows[3].turns] == [("", ""), ("a: b", "x"), ("a: b", "x")] and not rows[3].valid and not rows[2].valid
    assert [tuple(t) for t in rows[None].turns] == [("User", "y")]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(200)] + [(200 + i, [1.0] * 8) for i in range(40)] + [(300, None), (320, [0.0] * 8), (340, [float("nan")] * 8), (360, [None] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    rows, good = defaultdict(list), {i: np.array(v) for i, v in vectors[:240]}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), top=5).orderBy("query_id", "rank").collect():
        rows[r.query_id].append(r.vec_id)
    best = {q: sorted((i for i in good if i != q), key=lambda i: (-round(float(good[i] @ good[q]), 9), i))[:5] for q in good if q % 20 == 0}
    assert set(rows) == set(best) and np.mean([len(set(rows[q]) & set(best[q])) / 5 for q in best]) >= 0.9


@pytest.mark.parametrize("rows, lengths", [(21, "equal"), (500, "equal"), (2000, "equal"), (6000, "equal"), (6000, "one long"), (6000, "alike"), (6000, "spread")])
def test_nearest_vectors_of_unlike_lengths(spark, rows, lengths):
    rng = np.random.default_rng(3)
    own = rng.normal(size=(rows, 64))
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    if lengths == "one long":
        own[7] *= 1000
    elif lengths == "spread":
        own *= rng.lognormal(sigma=1.5, size=(rows, 1))
    elif lengths == "alike":
        own *= rng.lognormal(sigma=0.2, size=(rows, 1))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)], "vec_id long, embedding array<double>")
    found = defaultdict(set)
    for r in nearest(frame, frame.where("vec_id % 20 = 0")).collect():
        found[r.query_id].add(r.vec_id)
    scores = own[::20] @ own.T
    scores[np.arange(len(scores)), np.arange(0, rows, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert all(len(found[q]) == 20 for q in range(0, rows, 20))
    assert np.mean([len(found[20 * k] & set(b.tolist())) / 20 for k, b in enumerate(best)]) >= 0.9


def test_quality(spark):
    docs = spark.createDataFrame([(i, numbered(i, i + 60) + "." if i % 3 else "### %%% " * 30, "a") for i in range(600)] + ODD, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(7, None), (None, 1)], "doc_id long, quality int")
    scored, score = score_quality(docs, fit_quality(docs, labels))
    rows = scored.where(held_out(F.col("doc_id"))).where("doc_id < 90 or doc_id > 93").collect()
    assert rows and all((r[score] > 0.5) == (r.doc_id % 3 > 0) for r in rows) and scored.count() == 605
    assert score_quality(docs, fit_quality(docs, labels.limit(0)))[0].count() == 605


@pytest.mark.parametrize("before", [0, 3, 200])
def test_licenses(spark, before):
    docs = [(1, f"{numbered(0, before)} released UNDER the MIT license. {numbered(0, 9)}", "a"), (2, "All rights\nreserved", "a"), (3, "the MIT license", "a"), *ODD]
    rows = find_licenses(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r.doc_id, r.license_id, r.first_word) for r in rows) == [(1, "MIT", before), (2, "All-Rights-Reserved", 0)]


@pytest.mark.parametrize("text, expected", [
    ("Licensed under CC BY 4.0", {"CC-BY-4.0"}),
    ("Licensed under CC BY-NC-SA 3.0.", {"CC-BY-NC-SA-3.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", {"CC-BY-SA-4.0"}),
    ("This work is licensed under the GNU General Public License, version 2", {"GPL-2.0"}),
    ("distributed under the GNU Lesser General Public Licence, version 2.1", {"LGPL-2.1"}),
    ("it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or", {"AGPL-3.0"}),
    ("it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or", {"GPL-2.0"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
    ("# SPDX-License-Identifier: (gpl-2.0-or-later WITH Classpath-exception-2.0) OR EUPL-1.2 */", {"GPL-2.0", "EUPL-1.2"}),
    ("Licensed under the Apache License, Version 2.0", {"Apache-2.0"}),
    ("The MIT License (MIT) Copyright (c) 2020 Somebody", {"MIT"}),
    ("This project is MIT licensed", {"MIT"}),
    ("License: Apache 2.0", {"Apache-2.0"}),
    ("Dual licensed under the MIT and GPL licenses", {"MIT", "GPL"}),
    ("This is not licensed under the MIT License", set()),
])
def test_license_versions(spark, text, expected):
    docs = [(1, f"{numbered(0, 7)} {text} {numbered(0, 9)}", "a"), (2, text, "a")]
    found = find_licenses(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.doc_id, r.license_id) for r in found} == {(d, name) for d in (1, 2) for name in expected}


def test_workers_give_memory_back_after_each_piece(monkeypatch):
    import pyarrow as pa

    from retail_lifecycle.llm import columns

    given = []
    monkeypatch.setattr(columns, "give_back_memory", lambda: given.append(1))
    pieces = list(columns.in_pieces(iter([pa.RecordBatch.from_pydict({"text": ["a" * 10] * 6})]), "text", size=20))
    assert len(pieces) == len(given) == 3
