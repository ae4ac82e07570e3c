"""Tests that the driver holds only the data it must send to the executors."""

from pyspark.sql import functions as F

from tests.helpers import settings
from tests.llm.corpus import create_documents_df
from wireloom.llm import line_dedup, tokenization
from wireloom.operators import joins


def test_rare_ngram_counts_are_not_broadcast(spark, monkeypatch):
    passage = " ".join(f"w{i}" for i in range(300))
    lines_df = create_documents_df(spark, [(1, f"{passage} a"), (2, f"{passage} b")])
    row_counts, original_broadcast = [], F.broadcast

    def spy_broadcast(df):
        if "gram" in df.columns:
            row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(line_dedup, "COMMON_GRAMS", 10)
    monkeypatch.setattr(line_dedup, "COMMON_GRAM_SAMPLE", 1.0)
    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    fingerprints_df = line_dedup.fingerprint_lines(lines_df)
    assert (
        line_dedup._shared_buckets(
            fingerprints_df, line_dedup.LineMatchConfig()
        ).count()
        == 2
    )
    assert max(row_counts) == 10


def test_wide_line_tables_respect_broadcast_threshold(spark, monkeypatch):
    lines = [f"a{n} b{n} c{n} d{n} {suffix}" for n in range(100) for suffix in "xy"]
    row_counts, original_broadcast = [], F.broadcast

    def spy_broadcast(df):
        if any(name.endswith(("sketch", "first", "size")) for name in df.columns):
            row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    monkeypatch.setattr(joins, "HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        result = line_dedup.deduplicate_lines(
            create_documents_df(spark, enumerate(lines))
        ).collect()
    assert {row.doc_id for row in result if row.removed_lines} == set(range(1, 200, 2))
    assert max(row_counts) == 3


def test_tokenizer_is_not_built_on_driver(spark, monkeypatch, tmp_path):
    (tmp_path / "tokenizer.json").write_text("{}")
    monkeypatch.setattr(tokenization, "Tokenizer", None)
    documents_df = create_documents_df(spark, [(1, "word")])
    tokenized_df = tokenization.tokenize_pieces(
        documents_df, f"{tmp_path}/tokenizer.json", end_id=1
    )
    assert "token_ids" in tokenized_df.columns
