"""Corpus jobs over the ``documents`` and ``embeddings`` tables.

Each function takes the session and the folder that holds the tables, and runs
one operator over a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    bpe,
    chosen_path,
    exact_dedup,
    language,
    lexical_search,
    line_dedup,
    merkle,
    packing,
    simhash,
    suffix_tree,
    token_counts,
    token_files,
    top_k,
)
from tidewater.session import job_dir, shared_dir, ship_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The vocabulary of all jobs that tokenize."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int):
    """A document's fold, from its identifier alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group of equal
    texts and the hash of its text with white space unified."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in token-budget batches of similar length."""
    docs = _table(spark, data_dir, "documents")
    return packing.pack(bpe.lengths(docs, tokenizer_file()), F.col("n_tokens"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = language.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash and its group of near-duplicates."""
    docs = _table(spark, data_dir, "documents")
    return simhash.near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words and of tokens under a unigram model."""
    docs = _table(spark, data_dir, "documents")
    return token_counts.count_tokens(docs, tokenizer_file())


def encoded_and_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number and hash of its BPE ids, and the hash of
    the text that they decode to."""
    docs = _table(spark, data_dir, "documents")
    found = bpe.encode(docs, tokenizer_file(), decoded=True)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-probability, learned from nine tenths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (_fold(10) != 0).alias("learn"))
    return suffix_tree.score(docs).withColumn("held_out", _fold(10) == 0)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to token files, and return what the
    files hold for each document."""
    folder = f"{job_dir(spark, 'tokens')}/ids"
    token_files.write(_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return token_files.read(spark, folder).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings").withColumn("vector", top_k.whole_numbers("embedding"))
    return top_k.top_k(vectors, F.col("vec_id") % 100 == 0)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.without_repeats(_table(spark, data_dir, "documents"))


def tampered_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents by source, and which of them no longer lead
    to its root once every other one has lost its line breaks."""
    docs = _table(spark, data_dir, "documents")

    def leaf(text):
        return merkle.row_hash([F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text])

    text = F.col("text")
    without_breaks = F.when(_fold(2) == 0, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    rows = docs.select("doc_id", "source", leaf(text).alias("leaf"), leaf(without_breaks).alias("claimed"))
    folder = job_dir(spark, "manifest")
    checked = merkle.verify(merkle.build(rows, folder, group="source", order="doc_id"), folder)
    digests = [F.lower(F.hex(c)).alias(name) for c, name in (
        ("leaf", "leaf"), ("subroot", "subroot"), ("root", "root"), ("proof", "proof_sha256"), ("folded_root", "folded_root")
    )]
    return checked.select("doc_id", *digests, "verified")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that are most like each benchmark item."""
    folder = f"{job_dir(spark, 'terms')}/index"
    lexical_search.build_index(_table(spark, data_dir, "documents"), folder)
    return lexical_search.search(spark, folder, _table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of those that share most of their word pairs."""
    docs = _table(spark, data_dir, "documents")
    found = chosen_path.near_duplicates(docs, job_dir(spark, "similar"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
