"""Report queries that run each corpus operator with production settings on a folder of tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.class_model import fit_and_score
from estate_analytics.llm.decontamination import mark_contamination
from estate_analytics.llm.frames import text_bytes
from estate_analytics.llm.language import fit_language_model, identify_language
from estate_analytics.llm.licenses import scan_licenses
from estate_analytics.llm.mixing import plan_mix
from estate_analytics.llm.near_duplicates import group_near_duplicates
from estate_analytics.llm.quality import assess_quality
from estate_analytics.llm.repeated_spans import remove_repeated_spans
from estate_analytics.llm.secret_scan import PATTERNS, scan_secrets
from estate_analytics.llm.sharding import assign_shards
from estate_analytics.llm.token_alignment import (
    align_tokens,
    count_links,
    tokenize_with_both,
)
from estate_analytics.llm.token_files import (
    read_token_files,
    get_tokenizer_path,
    write_token_files,
)
from estate_analytics.llm.word_variants import group_variants, extract_words
from estate_analytics.sinks.scratch import new_shared_temp_path

log = logging.getLogger(__name__)

TOKENIZER = "byte_bpe_50k.json"
SECONDARY_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT = 2
NUM_SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and any extra columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the evaluation items (``item_id``, ``text``) to exclude from the training data."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split for language identification."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def export_tokens(documents: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    spark = documents.sparkSession
    output = output or new_shared_temp_path(spark, "tokens")
    write_token_files(
        documents, output, get_tokenizer_path(TOKENIZER), end_id=END_OF_DOCUMENT
    )
    log.info("wrote token files to %s", output)
    return read_token_files(spark, output).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export the corpus to binary token files and report each document's location in them."""
    return export_tokens(read_corpus(spark, folder))


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word counts, compression metrics and quality filter result."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(read_corpus(spark, folder)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "compression_ratio",
        "band_verdict",
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a hash of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_corpus(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate group and whether deduplication keeps it."""
    return group_near_duplicates(read_corpus(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and whether it is contaminated."""
    return mark_contamination(
        _read_texts(spark, folder), read_benchmark(spark, folder)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout split."""
    documents = read_corpus(spark, folder)
    model = fit_language_model(documents.filter(~is_held_out()))
    return identify_language(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "lang_family"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes, and its highest containment score."""
    return scan_licenses(read_corpus(spark, folder)).select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_licenses"),
        F.array_join("licenses", ",").alias("licenses"),
        F.array_max("matches.containment").alias("containment"),
    )


def ring_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, with shard row counts differing by at most one."""
    doc_metadata = read_corpus(spark, folder).select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_corpus(spark, folder), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repeated_span_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's bytes in repeated 200-byte substrings, and a hash of the remainder."""
    n_bytes = F.length(text_bytes()).cast("long")
    return remove_repeated_spans(_read_texts(spark, folder)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a class-based language model trained on 6/7 of the corpus."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model, scores = fit_and_score(read_corpus(spark, folder), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's alignment between two tokenizers, with a hash of its token groups."""
    tokenizer_paths = get_tokenizer_path(TOKENIZER), get_tokenizer_path(
        SECONDARY_TOKENIZER
    )
    tokenized = tokenize_with_both(read_corpus(spark, folder), *tokenizer_paths)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(tokenized, count_links(tokenized))
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def word_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map longer words in the corpus to much more frequent words they may be misspellings of."""
    return group_variants(extract_words(read_corpus(spark, folder)))


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus(spark, folder).select("doc_id", "text")
