"""The corpus operators applied to whole tables of a folder; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lifecycle.llm.chat import format_chats, learned_text, read_chats
from retail_lifecycle.llm.decontamination import find_matches, matched_words
from retail_lifecycle.llm.licenses import find_licenses
from retail_lifecycle.llm.mixing import mix_sources
from retail_lifecycle.llm.near_duplicates import MinHash, find_groups
from retail_lifecycle.llm.neighbours import nearest
from retail_lifecycle.llm.packing import pack, token_pieces
from retail_lifecycle.llm.quality import fit_quality, held_out, score_quality
from retail_lifecycle.llm.repeats import remove_repeats
from retail_lifecycle.llm.search import search
from retail_lifecycle.llm.tokens import tokenizer_path
from retail_lifecycle.llm.warc import read_records, write_archives
from retail_lifecycle.llm.wavelet import read_token_files, write_token_files
from retail_lifecycle.llm.whitening import fit_whitening, whiten
from retail_lifecycle.operators.ranking import exact_rank

#: Documents with a lower quality score are rejected.
KEPT_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many of them benchmark windows cover, and the items that match."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found, (n_words, spans, items) = find_matches(docs, table(spark, folder, "benchmark"))
    n_hit = matched_words(spans)
    return found.select(
        "doc_id", n_words, n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col(n_words))).alias("contaminated"))


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens."""
    docs = table(spark, folder, "documents")
    return pack(token_pieces(docs, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=4096, ids=False), capacity=4096)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files and read back through their index."""
    index = write_archives(table(spark, folder, "pages"), date="2024-01-01T00:00:00Z")
    return read_records(index.captures()).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what reads back from the output."""
    chats = format_chats(turns)
    read, learned = read_chats(F.col("formatted")), learned_text(F.col("segments"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", "formatted", "valid", read.alias("turns"), learned.alias("learned"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "valid"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' token ids written to wavelet files in id order and read back."""
    files = write_token_files(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: texts that share four fifths of their four-word shingles."""
    groups = find_groups(table(spark, folder, "documents"), MinHash(threshold=0.8, shingle=4))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of passages of twenty words that start earlier in the corpus."""
    cleaned, (n_words, n_removed) = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), window=20)
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cleaned.select("doc_id", n_words, n_removed, F.sha2(F.trim(kept).cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), top=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored, score = score_quality(docs, fit_quality(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score, (F.col(score) >= KEPT_FROM).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return find_licenses(table(spark, folder, "documents"))


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), top=50)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2 and 3 in turn, in the order of their names."""
    docs = table(spark, folder, "documents")
    sources = exact_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    mix = mix_sources(docs, sources.select("source", ((F.col("place") - 1) % 3 + 1).alias("weight")))
    taken = mix.pieces.groupBy("row").agg(F.sum("length").alias("taken"))
    return mix.documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors along their sixteen leading principal components, each scaled to variance 1."""
    entry_ok = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    vectors = table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & F.forall("embedding", entry_ok))
    whole = vectors.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    fit = fit_whitening(whole, components=16)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e)) for e in fit.explained])
    return (whiten(whole, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
                    shares[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error")))
