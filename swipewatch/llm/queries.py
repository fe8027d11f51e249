"""Queries that run each text operator with its production settings on a full table from a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, sha2, size

from swipewatch.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from swipewatch.llm.decontamination import with_leaks
from swipewatch.llm.html_extraction import (
    load_example_pages,
    fit_block_tree,
    with_main_text,
)
from swipewatch.llm.language_id import fit_language_filters, with_language
from swipewatch.llm.line_dedup import remove_duplicate_lines
from swipewatch.llm.near_dedup import with_duplicate_classes
from swipewatch.llm.packing import pack_documents
from swipewatch.llm.quality_classifier import fit_classifier, with_quality
from swipewatch.llm.quality_rules import apply_rules, learn_rules
from swipewatch.llm.substring_dedup import remove_duplicate_substrings
from swipewatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    find_domains_with_terms,
    build_rule_table,
    with_url_verdicts,
)
from swipewatch.operators.skew import repartition_small_input

# (held-out fold, number of folds) for each model.
QUALITY_HOLD_OUT = (0, 5)
LANGUAGE_HOLD_OUT = (2, 4)

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Crawl rules as (verdict, host, path), and the blocklist of terms matched against domain names.
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
BLOCKED_TERMS = (
    "adult",
    "ads",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out fold."""
    return LABELS.read(spark, data_dir).filter(~in_fold(*QUALITY_HOLD_OUT))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed and learned quality rules."""
    documents = DOCUMENTS.read(spark, data_dir)
    evaluated = apply_rules(
        repartition_small_input(documents),
        learn_rules(documents, training_labels(spark, data_dir)),
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *stat_columns, "base_failed", "kept", "rule")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level CNN, and flag those held out from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    scored = with_quality(
        repartition_small_input(documents),
        fit_classifier(documents, training_labels(spark, data_dir)),
    )
    return scored.select(
        "doc_id", in_fold(*QUALITY_HOLD_OUT).alias("held_out"), "score", "predicted"
    )


def deduplicate_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 50 bytes or more, returning per-document counts and a digest of the remainder."""
    deduplicated = remove_duplicate_substrings(
        repartition_small_input(DOCUMENTS.read(spark, data_dir))
    )
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line from each document."""
    return remove_duplicate_lines(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed_lines"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, and flag the one to keep in each cluster."""
    return with_duplicate_classes(
        repartition_small_input(DOCUMENTS.read(spark, data_dir))
    ).select("doc_id", "class_id", "kept")


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment's position and a checksum of its token ids."""
    segments = pack_documents(
        repartition_small_input(DOCUMENTS.read(spark, data_dir)),
        tokenizer_path(tokenizer_dir),
        END_OF_DOCUMENT_ID,
    )
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(
        repartition_small_input(PAGES.read(spark, data_dir)),
        fit_block_tree(load_example_pages(spark)),
    )
    return pages.select("page_id", "url", "text", "n_chars")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the crawl rules, falling back to the blocklist of domain terms."""
    pages = PAGES.read(spark, data_dir)
    evaluated = with_url_verdicts(
        pages,
        build_rule_table(spark, URL_RULES),
        find_domains_with_terms(pages, BLOCKED_TERMS),
    )
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, and flag those held out from training."""
    documents = repartition_small_input(DOCUMENTS.read(spark, data_dir))
    held_out = in_fold(*LANGUAGE_HOLD_OUT)
    predictions = with_language(
        documents, fit_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and list the matching items and positions."""
    flagged = with_leaks(
        repartition_small_input(DOCUMENTS.read(spark, data_dir)),
        BENCHMARK.read(spark, data_dir),
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_items"), "leaks"
    )
