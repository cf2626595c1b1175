"""From raw documents to training tokens: five stages, each over all that the one before kept.

``run(spark, tables_dir)`` reads ``documents`` and ``benchmark`` from a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.llm import content_sort, decontamination, languages, near_duplicates, tokens
from clickstar.llm.jobs import tokenizer_file
from clickstar.session import materialize

#: Words of a benchmark item from which finding it drops a document: one whole shingle.
LEAST_ITEM_WORDS = 5


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language; the others get the language found in their text, whatever was given."""
    model = languages.fit_languages(docs)
    found = docs.withColumn("_found", languages.language_spans(model, F.col("text"))["lang"])
    return (found.where(~F.col("_found").eqNullSafe("und"))
            .withColumn("lang", F.coalesce("_found", "lang")).select(docs.columns))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the smallest doc_id."""
    return content_sort.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest doc_id.

    Documents without a doc_id can't be told apart: all stay if one of them has no near copy with a doc_id.
    """
    groups = near_duplicates.near_duplicates(docs, shingle_words=4, max_bits=4)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, or something very like it.

    Items of fewer than ``LEAST_ITEM_WORDS`` words, such as "yes", occur in any text and drop nothing.
    Documents are told apart by a digest of their text, so a null or repeated doc_id does no harm.
    """
    benchmark = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    digest = F.sha2("text", 256)
    found = decontamination.find_benchmark_passages(docs.select("text", digest.alias("digest")), benchmark, id_col="digest")
    return docs.join(found.where(F.col("n_words") >= LEAST_ITEM_WORDS).select("digest"), digest == F.col("digest"), "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to exactly its text."""
    ranks = tokens.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    encode = tokens.checked_encoder(spark, ranks)
    return (docs.withColumn("_encoded", encode("text")).withColumn("token_ids", F.col("_encoded.ids"))
            .select("doc_id", "lang", "source", tokens.n_tokens(F.col("token_ids")).alias("n_tokens"), "token_ids",
                    F.col("_encoded.intact").alias("intact")))


STAGES = [
    ("language", identified),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
