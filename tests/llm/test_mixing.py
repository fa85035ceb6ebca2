"""Source mixing on rows made up here: shares, gapless order, whole documents."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from retail_lifecycle.llm.mixing import mix_sources

DOCS = "doc_id long, text string, source string, slot int, part string"


def mixed(docs, weights):
    documents, pieces = mix_sources(docs, weights, block=16)
    return documents.collect(), sorted(pieces.collect(), key=lambda p: (p.slot, p.offset))


def test_shares_order_and_reruns(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 3}", 0, "x") for i in range(600)]
    rows += [(700, "a b c", "tiny", 0, "x"), (701, None, None, 0, "x"), (702, "x y", None, 0, "x"), (702, "x y", None, 0, "x"), (None, "q " * 3000, "s0", 0, "x"), (703, " ", "blank", 0, "x"), (704, "n", "no weight", 0, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("s0", 1), ("s1", 2), ("s2", 6), ("tiny", 1), (None, 1), ("blank", 1)], "source string, weight int")
    documents, pieces = mixed(docs, weights)
    assert len(documents) == len(rows)
    size, target = Counter(), {}
    for d in documents:
        size[d.source] += d.size
        target[d.source] = d.target
    total = sum(size.values())
    assert {d.source: d.source_size for d in documents} == dict(size)
    assert target["tiny"] == 9 and target[None] == 12 and target["blank"] == target["no weight"] == 0
    assert sum(target.values()) == pytest.approx(total) and target["s1"] == pytest.approx(2 * target["s0"])
    assert target["s2"] == pytest.approx(min(3 * size["s2"], 6 * target["s0"]))

    by_row, taken, covered = {d.row: d for d in documents}, Counter(), defaultdict(Counter)
    for p in pieces:
        taken[by_row[p.row].source] += p.length
        covered[p.row].update(range(p.start, p.start + p.length))
    assert all(taken[s] == round(t) for s, t in target.items())
    assert all(set(words) <= set(range(by_row[row].size)) and max(words.values()) <= 3 for row, words in covered.items())
    slots = defaultdict(list)
    for p in pieces:
        slots[p.slot].append(p)
    for own in slots.values():
        assert [p.offset for p in own] == [sum(p.length for p in own[:k]) for k in range(len(own))] and sum(p.length for p in own) <= 16
        assert len({by_row[p.row].source for p in own}) == 1
    # Each quarter of the sequence holds every large source nearly in its share.
    order = sorted(slots)
    for k in range(4):
        part = Counter(by_row[slots[s][0].row].source for s in order if 4 * s // (order[-1] + 1) == k)
        for source in ("s0", "s1", "s2"):
            assert part[source] * 16 == pytest.approx(target[source] / 4, abs=16 * 8)

    key = lambda rows: sorted((p.slot, p.offset, str(p.doc_id), p.start, p.length) for p in rows)
    assert key(mixed(docs.repartition(5), weights)[1]) == key(pieces)


def test_without_rows_or_words(spark):
    docs = spark.createDataFrame([(1, None, "a", 0, "x"), (2, "", None, 0, "x")], DOCS)
    weights = spark.createDataFrame([("a", 1), (None, 2)], "source string, weight int")
    documents, pieces = mixed(docs, weights)
    assert [(d.size, d.target) for d in documents] == [(0, 0), (0, 0)] and not pieces
    assert mixed(docs.limit(0), weights) == ([], []) and not mixed(docs, weights.limit(0))[1]
