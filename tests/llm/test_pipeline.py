"""Each stage of the corpus pipeline on a few documents made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from retail_lifecycle.llm.tokens import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + rng.choice("aeiou") + rng.choice("klmnpqrst") + str(rng.randrange(9)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()], DOCS)


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, prose("item", 30))], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_quality_keeps_good_documents(spark, folder):
    docs = frame(spark, {i: prose(i) + "." if i % 3 else "### %%% " * 30 for i in range(600)})
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i in range(600) if i % 3}


def test_one_of_each_group_stays(spark, folder):
    docs = frame(spark, {1: prose(1), 2: prose(1) + " end", 3: prose(3), 4: None, 5: ""})
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert sorted(map(tuple, kept.collect())) == sorted(tuple(r) for r in docs.collect() if r.doc_id != 2)


def test_repeats_are_cut(spark, folder):
    shared = prose("shared", 60)
    docs = frame(spark, {1: f"{prose(1)} {shared}", 2: f"{prose(2)} {shared} {prose(5)}", 3: shared, 4: None})
    kept = {r.doc_id: r for r in corpus_pipeline.cut_repeats(spark, docs, folder).collect()}
    assert set(kept) == {1, 2, 4} and kept[1].text == f"{prose(1)} {shared}"
    assert kept[2].text.split() == f"{prose(2)} {prose(5)}".split() and kept[2].n_chars == len(kept[2].text)


def test_contaminated_documents_go(spark, folder):
    docs = frame(spark, {1: prose(1), 2: f"{prose(2)} {prose('item', 30)} {prose(3)}", 3: None})
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, folder).collect()
    # What is left of the second document, if anything, holds nothing of the item.
    assert {1, 3} <= {r.doc_id for r in kept} and not any(prose("item", 30) in (r.text or "") for r in kept)


def test_packing_keeps_every_token(spark, folder):
    texts = {1: prose(1), 2: prose(2, 6000), 3: None}
    rows = corpus_pipeline.pack_sequences(spark, frame(spark, texts), folder).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for doc_id, text in texts.items():
        own = sorted((r.piece, r.ids) for r in rows if r.doc_id == doc_id)
        assert np.concatenate([np.frombuffer(ids, "<u4") for _, ids in own]).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert all(r.offset + r.length <= 4096 for r in rows)
