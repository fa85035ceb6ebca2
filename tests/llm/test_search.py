"""Lexical search against plain Python scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from retail_lifecycle.llm import search as module
from retail_lifecycle.llm.search import search

DOCS = "doc_id long, text string, score string, rank int"


def terms(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scores(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    documents, length = len(counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(t for t in terms(text) if t in held)
    found = {}
    for item, own in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) for t in own}
        rows = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * c.total() * documents // length))) for t, w in weight.items()), doc_id) for doc_id, c in counts]
        found[item] = sorted((r for r in rows if r[0] < 0), key=lambda r: (r[0], r[1] is not None, r[1] or 0))[:top]
    return {item: rows for item, rows in found.items() if rows}


@pytest.mark.parametrize("batch_terms", [100_000, 40])
def test_search_equals_scoring_everything(spark, monkeypatch, batch_terms):
    monkeypatch.setattr(module, "BATCH_TERMS", batch_terms)
    monkeypatch.setattr(module, "SAMPLE_DOCUMENTS", 100)
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "aeéXy1" for b in "bcdfgß漢"]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, range(1, 1 + len(vocabulary)), k=n))
    docs = [(i, text(rng.choice([3, 20, 60]))) for i in range(900)]
    docs += [(1000 + i, docs[7][1]) for i in range(80)] + [(7, "aB"), (7, "aB"), (None, docs[8][1]), (2000, None), (2001, ""), (2002, " -!"), (2003, "éb " * 30_000)]
    items = [(i, text(rng.choice([2, 12]))) for i in range(20)] + [(3, "eb"), (30, docs[7][1]), (None, "ab ed"), (31, None), (32, "?"), (33, "nowhere")]
    found = search(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string"), top=10)
    rows = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: r.rank):
        rows[r.item_id].append((-r.score, r.doc_id))
        assert r.rank == len(rows[r.item_id])
    assert rows == scores(docs, items, 10)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a", "x", 1)], DOCS), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
