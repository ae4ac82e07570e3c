"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, and each result is materialized to shared storage before the next stage reads it.

In every stage, empty input yields empty output, texts are never truncated, and null text is treated
as empty. Other columns pass through unchanged, regardless of their names or null values, until the
packing stage, which ignores them.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.llm.columns import quoted_columns
from wireloom.llm.decontamination import find_contamination
from wireloom.llm.jaccard_join import find_near_duplicate_groups
from wireloom.llm.line_dedup import deduplicate_lines
from wireloom.llm.packing import assemble_sequences, pack_pieces
from wireloom.llm.queries import build_document_pieces, score_quality
from wireloom.llm.storage import load, store
from wireloom.operators.joins import lookup_join
from wireloom.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a struct so that operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct(*quoted_columns(docs.drop("text"))).alias("given")
    )


def _restore_passthrough_columns(nested_df: DataFrame, docs: DataFrame) -> DataFrame:
    return nested_df.select("text", "given.*").select(*quoted_columns(docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a rule ensemble fitted on the ``labels`` table.

    Scores depend only on the text, so duplicate rows are kept or dropped together. The threshold is
    inclusive. If no document is labelled low quality, all documents are kept.
    """
    scored_df = score_quality(
        _nest_passthrough_columns(docs), load(spark, sf_dir, "labels")
    )
    return _restore_passthrough_columns(scored_df.filter("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that are left with only whitespace as a result.

    Each line is kept in the document with the smallest id (nulls first). Duplicate rows produce
    identical output, and empty texts are kept. ``n_chars`` is recomputed.
    """
    deduped_df = deduplicate_lines(_nest_passthrough_columns(docs))
    retained_df = deduped_df.filter(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    updated_columns = (
        {"n_chars": F.length("text").cast("bigint")}
        if "n_chars" in docs.columns
        else {}
    )
    return _restore_passthrough_columns(retained_df, docs).withColumns(updated_columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near-duplicates.

    Among rows with the same id, the one whose text sorts first is kept. Empty texts never count as
    duplicates, and rows with a null id cannot be compared; both are kept.
    """
    duplicates_df = (
        find_near_duplicate_groups(docs)
        .groupBy("doc_id")
        .agg(
            F.expr("any(component_id != doc_id) AS is_copy"), F.count("*").alias("rows")
        )
        .filter("is_copy OR rows > 1")
    )
    duplicates_df = store(duplicates_df.drop("rows"))
    deduped_df = lookup_join(
        _nest_passthrough_columns(docs),
        duplicates_df.select("doc_id"),
        ["doc_id"],
        "left_anti",
    )
    repeated_ids_df = duplicates_df.filter("NOT is_copy").select("doc_id")
    if not repeated_ids_df.isEmpty():
        repeated_rows_df = lookup_join(
            _nest_passthrough_columns(docs), repeated_ids_df, ["doc_id"], "left_semi"
        )
        first_row = F.expr(
            "min_by(struct(text, given), struct(text, to_json(given))) AS first"
        )
        deduped_df = deduped_df.unionByName(
            repeated_rows_df.groupBy("doc_id")
            .agg(first_row)
            .select("doc_id", "first.*")
        )
    return _restore_passthrough_columns(deduped_df, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table.

    Overlap depends only on the text, so duplicate rows are kept or dropped together. Empty texts
    are kept.
    """
    flagged_df = find_contamination(
        _nest_passthrough_columns(docs), load(spark, sf_dir, "benchmark")
    )
    return _restore_passthrough_columns(flagged_df.filter("NOT contaminated"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and assign each of its pieces a position in a training sequence.

    All rows are packed, including those with a null or duplicate id. An empty text becomes a single
    end-of-sequence token.
    """
    return pack_pieces(build_document_pieces(docs))


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in a corpus directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write the training sequences of a corpus folder as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.corpus)).write.parquet(args.output)


if __name__ == "__main__":
    main()
