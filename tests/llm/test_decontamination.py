"""Matches against test items, compared with a plain search for every window."""

import random
import re

from retail_lifecycle.llm.decontamination import decontaminate, find_matches, remove_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain(text, items, window):
    own, hit, found = split(text), set(), set()
    for item, other in items:
        other = split(other)
        n = min(window, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


def covered(spans):
    return [i for s in spans for i in range(s["first"], s["last"] + 1)]


def check(spark, docs, items, window, **options):
    frame = spark.createDataFrame(docs, "doc_id long, text string, n_words string")
    found, (n_words, spans, ids) = find_matches(frame, spark.createDataFrame(items, "item_id long, text string"), window=window, **options)
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert (row[n_words], covered(row[spans]), row[ids]) == plain(row["text"], items, window)


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    for vocabulary, window in ((3, 4), (6, 3), (30, 2)):
        some = lambda most: " ".join(rng.choice("aBcdéfghijklmnopqrstuvwxyzß0123")[0] if vocabulary == 30 else "aBcdef"[rng.randrange(vocabulary)] for _ in range(rng.randrange(most)))
        items = [(i, some(9)) for i in range(12)] + [(3, "c a b"), (50, None), (51, ""), (52, "!?")]
        docs = [(i, some(60), "x") for i in range(60)] + [(7, None, None), (None, "", "x"), (8, "  ,", "x"), (8, "  ,", "x")]
        check(spark, docs, items, window)
        check(spark, docs, items, window, block_words=10)


def test_no_items_and_no_documents(spark):
    check(spark, [(1, "a b c", "x")], [], 3)
    check(spark, [], [(1, "a b c")], 3)


def test_contaminated_documents_go_and_spans_can_be_cut(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    long = " ".join(f"x{i}" for i in range(400))
    docs = spark.createDataFrame([(1, f"Before. {passage.upper()}, after é"), (2, long), (3, f"{long} {passage}"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(0, passage)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate(docs, items).collect()) == [2, 3, 4]
    found, (_, spans, _) = find_matches(docs, items)
    texts = {r.doc_id: r.text for r in remove_spans(found, spans).collect()}
    assert texts == {1: "Before. , after é", 2: long, 3: f"{long} ", 4: None}
