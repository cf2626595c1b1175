"""Corpus jobs: each reads its table from a folder and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickstar.llm import (
    content_sort, decontamination, languages, lexical_search, licenses, line_quality, near_duplicates, repeated_passages,
    source_mix, tokens, url_rules)

TOKEN_LIMIT = 512
#: Score from which a document counts as good.
GOOD_SCORE = 0.3
#: Weights of sources at the start and the end of a training run, dealt out in turn; they average 3, 1 and 2.
WEIGHT_CURVES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four words differ in at most four bits."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, exact or nearly so."""
    return decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _remainder(divisor: int) -> Column:
    """Splits documents into folds that don't depend on their order or number."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; one in five is held out from learning."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = line_quality.fit_quality(docs, labels.where(_remainder(5) != 0))
    scored = docs.select("doc_id", line_quality.document_quality(model, F.col("text"))["score"].alias("score"))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; one in three is held out from learning."""
    docs = _table(spark, tables_dir, "documents")
    model = languages.fit_languages(docs.where(_remainder(3) != 1))
    found = docs.select("doc_id", languages.language_spans(model, F.col("text")).alias("found"))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats 13 words of an earlier one, and a digest of the rest."""
    rest = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"), window=13)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def keep_latest_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among the documents; the one with the largest doc_id stays."""
    return content_sort.exact_duplicates(_table(spark, tables_dir, "documents"), keep="largest")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the site rules and the list of unwanted hosts block."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and labels of every document."""
    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    return found.withColumnsRenamed({"n_notices": "n_base", "notice_labels": "base_labels"})


def token_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 512 tokens."""
    with open(tokenizer_file("byte_bpe_50k.json", folder), encoding="utf-8") as file:
        count = tokens.prefix_counter(spark, file.read())
    text = F.coalesce("text", F.lit(""))
    counted = (_table(spark, tables_dir, "documents")
               .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count(text).alias("prefixes")))
    return counted.select("doc_id", "n_bytes", tokens.tokens_in(F.col("prefixes")).alias("n_tokens"),
                          (~tokens.fits(F.col("prefixes"), TOKEN_LIMIT)).alias("over_limit"))


def token_round_trip(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    ranks = tokens.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", folder))
    encode = tokens.token_encoder(spark, tokens.tokenizer_json(ranks))
    decode = tokens.token_decoder(spark, ranks)
    return (_table(spark, tables_dir, "documents")
            .select("doc_id", encode(F.coalesce("text", F.lit(""))).alias("ids"))
            .select("doc_id", "ids", decode("ids").alias("decoded"))
            .select("doc_id", tokens.n_tokens(F.col("ids")).alias("n_tokens"),
                    F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return lexical_search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a run of 1.5 times all words takes, with sources weighted in turn."""
    sizes = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")).alias("size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(WEIGHT_CURVES)  # one row a source
    curve = F.get(F.array(*(F.array(*map(F.lit, points)) for points in WEIGHT_CURVES)), turn)
    schedule = (sizes.select("source").distinct().select("source", curve.alias("curve"))
                .select("source", F.posexplode("curve").alias("at", "weight")))
    mixed = source_mix.mix_sources(sizes, schedule, share=1.5, repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", F.col("readings.position").alias("positions"))
