"""Predefined queries that run each operator on a corpus directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.llm.decontamination import find_contamination
from wireloom.llm.html_text import extract_main_text
from wireloom.llm.jaccard_join import find_near_duplicate_groups
from wireloom.llm.licenses import scan_licenses
from wireloom.llm.line_dedup import deduplicate_lines
from wireloom.llm.packing import pack_pieces
from wireloom.llm.quality_rules import apply_quality_rules
from wireloom.llm.rule_ensemble import classify_quality, fit_rule_ensemble
from wireloom.llm.storage import load
from wireloom.llm.tokenization import tokenize_pieces

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def score_quality(documents_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Classify documents with a rule ensemble trained without the held-out labels."""
    return classify_quality(
        documents_df, fit_rule_ensemble(documents_df, labels_df.filter(~is_held_out()))
    )


def build_document_pieces(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC32 checksum of each piece's token ids."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces_df = tokenize_pieces(
        documents_df, tokenizer_path, EOS_TOKEN_ID, wordwise=True
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("token_ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    return find_near_duplicate_groups(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(load(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping the first occurrence of each."""
    return deduplicate_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece to a 4,096-token sequence and an offset within it."""
    return pack_pieces(
        build_document_pieces(load(spark, data_dir, "documents")).drop("token_ids")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id", "licenses"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    return apply_quality_rules(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good."""
    scored_df = score_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a SHA-256 digest of the matched item ids."""
    documents_df = load(spark, data_dir, "documents")
    benchmark_df = load(spark, data_dir, "benchmark")
    return find_contamination(documents_df, benchmark_df).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )
