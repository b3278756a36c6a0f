"""A training corpus from raw documents: language, copies, near copies, batches.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns documents with the same columns. The
last returns the place of every document piece in the training batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import bpe, exact_dedup, language, packing, simhash
from tidewater.llm.queries import tokenizer_file
from tidewater.session import job_dir, shared_dir, ship_package

# A document stays if one language has at least this share of its letters.
MIN_LANGUAGE_SHARE = 0.3
# And if its n-grams are likelier in the languages found than by chance.
MIN_CONFIDENCE = 0.0


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, without a prevailing language or unlike
    all known ones, and label the others that have no language.

    If no document has a label, nothing is known about languages: all documents
    with letters stay, unlabelled."""
    ship_package(spark)
    model = language.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"[\p{L}\p{M}]"))
    found = docs.select(F.struct("*").alias("doc"), language.identify(F.col("text"), model).alias("found"))
    kept = found.where(
        (F.col("found.lang") != language.UNKNOWN)
        & (F.col("found.score") >= MIN_LANGUAGE_SHARE)
        & (F.col("found.confidence") >= MIN_CONFIDENCE)
    )
    lang = F.coalesce("doc.lang", "found.lang")
    return kept.select(*[lang.alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for white space."""
    return exact_dedup.mark_copies(docs).where("kept").select("doc.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates.

    Documents without identifier come last, and a hash of the text tells apart
    those that share one. Rows equal in both stay or go together.
    """
    ship_package(spark)
    # named doc_id in the groups too, where only the smallest of a group counts
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("hash"))
    keyed = docs.select(F.struct("*").alias("doc"), row.alias("row"))
    groups = simhash.near_duplicates(docs.select(row.alias("row"), "text"), doc_id="row")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return keyed.join(first, "row", "left_semi").select("doc.*")


def training_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in batches of similar length, counted in BPE tokens."""
    ship_package(spark)
    shared_dir(spark)
    return packing.pack(bpe.lengths(docs, tokenizer_file()), F.col("n_tokens"))


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("without_near_copies", without_near_copies),
    ("training_batches", training_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next."""
    folder = job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
