"""A training corpus from raw documents: five stages, each written before the next reads it.

A stage takes (spark, docs, folder): the documents that its predecessor kept, and the
folder with the tables ``labels`` and ``benchmark``. All but the last return documents
with their columns; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lifecycle.llm.decontamination import decontaminate
from retail_lifecycle.llm.near_duplicates import drop_near_duplicates
from retail_lifecycle.llm.packing import pack, token_pieces
from retail_lifecycle.llm.quality import fit_quality, score_quality
from retail_lifecycle.llm.queries import KEPT_FROM, table
from retail_lifecycle.llm.repeats import remove_repeats
from retail_lifecycle.llm.tokens import tokenizer_path
from retail_lifecycle.operators.ranking import cut_lineage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored, score = score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))
    return scored.where(F.col(score) >= KEPT_FROM).drop(score)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those with nothing left go."""
    cleaned, added = remove_repeats(docs)
    removed, size = F.col(added[1]), F.length("text").cast(docs.schema["n_chars"].dataType)
    return (cleaned.where((removed == 0) | (removed < F.col(added[0])))
            .withColumn("n_chars", F.when(removed > 0, size).otherwise(F.col("n_chars"))).drop(*added))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    return decontaminate(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids with their places in sequences of 4096."""
    pieces = cut_lineage(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096).withColumn("row", F.monotonically_increasing_id()))
    places = pack(pieces.select("row", "length"), capacity=4096).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").drop("row")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeats),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's ``documents``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
