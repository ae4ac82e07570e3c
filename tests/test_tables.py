"""Tests for tables and exports: atomic writes, idempotent replays and lossless round trips."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.helpers import create_df, to_records
from wireloom import runtime
from wireloom.sources import exports, tables
from wireloom.sources.tables import Table, read_table

SCHEMA = {"key": "int", "text": "string"}


def rows(spark, *pairs):
    return create_df(
        spark, SCHEMA, [dict(zip(SCHEMA, pair, strict=True)) for pair in pairs]
    )


def test_failed_replace_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    table.replace(rows(spark, (1, "old")))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("id key", "if(id = 8, raise_error(''), 'a') text")
        )
    assert table.read().collect() == [(1, "old")]
    table.replace(rows(spark, (2, "new")))
    assert read_table(spark, str(tmp_path)).collect() == [(2, "new")]


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    table.append(rows(spark, (1, "a")), "monday")
    assert table.append(rows(spark, (2, "b")), "monday").collect() == [(1, "a")]
    table.append(rows(spark, (1, "a")), "tuesday")
    assert table.read().collect() == [(1, "a")] * 2


def test_rejects_path_traversal_in_tag(spark, tmp_path):
    with pytest.raises(ValueError, match="tag"):
        Table(spark, str(tmp_path)).append(rows(spark), "../elsewhere")


def test_upsert_replaces_all_rows_for_key_and_compacts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PIECES", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"])
    table.upsert(
        rows(spark, (None, "a"), (None, "b"), (1, "kept"), (1, "too")), "first"
    )
    for i in range(4):
        table.upsert(rows(spark, (None, str(i))))
    table.upsert(rows(spark, (None, "replayed")), "first")
    assert set(read_table(spark, table.path).collect()) == {
        (None, "3"),
        (1, "kept"),
        (1, "too"),
    }
    assert table.read(matching=rows(spark, (None, ""))).collect() == [(None, "3")]
    assert max(map(len, table.pieces().values())) <= 3


def test_single_key_batch_reads_and_compacts_only_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PIECES", 2)
    table = Table(spark, str(tmp_path), SCHEMA, key=["key"])
    table.upsert(spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS text"))
    initial_pieces = {pieces[0] for pieces in table.pieces().values()}
    for text in "abc":
        table.upsert(rows(spark, (7, text)))

    matched_df = Table(spark, table.path).read(matching=spark.range(7, 8).toDF("key"))
    assert matched_df.collect() == [(7, "c")]
    assert (
        len({re.search(r"_part=(\d+)", path)[1] for path in matched_df.inputFiles()})
        == 1
    )
    merge_tags = [version.tag for version in table.history() if version.mode == "merge"]
    assert table.read_tagged(merge_tags).collect() == [(7, "b")]
    assert {pieces[0] for pieces in table.pieces().values()} == initial_pieces
    assert table.read().count() == 20_000


def test_empty_keyed_table_preserves_schema(spark, tmp_path):
    Table(spark, str(tmp_path), key=["key"]).upsert(rows(spark))
    assert dict(read_table(spark, str(tmp_path)).dtypes) == SCHEMA


def test_fixed_path_exposes_only_latest_export(spark, tmp_path):
    exports.write_csv(rows(spark, (1, "first")), str(tmp_path))
    exports.write_csv(rows(spark, (2, "second")), str(tmp_path), "run")
    exports.write_csv(rows(spark, (3, "replayed")), str(tmp_path), "run")
    with pytest.raises(PySparkException):
        exports.write_csv(
            spark.range(1).selectExpr("string(raise_error('')) x"), str(tmp_path)
        )
    for path in (f"{tmp_path}/current", f"{tmp_path}/*"):
        assert spark.read.csv(path, header=True).collect() == [("2", "second")]


def test_scratch_scope_deletes_only_its_staged_data_on_exit(spark):
    unscoped_df = runtime.stage(spark.range(3))
    with runtime.scratch_scope(spark):
        scoped_file = Path(urlparse(runtime.stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.parent.exists() and unscoped_df.count() == 3


def test_path_without_scheme_resolves_to_default_file_system(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    assert runtime.qualify_path(spark, "/lake/raw/") == "/lake/raw"
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./lake", "file:///")
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert runtime.qualify_path(spark, "/lake/raw") == "viewfs://cluster/lake/raw"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(st.tuples(st.none() | st.text(), st.none() | st.floats(allow_nan=False)))
)
@example(
    [
        (text, 5e-324)
        for text in ["", "\r", "a\r\n", '"', '\\"', "#", " ", "\0", "﻿", None]
    ]
)
def test_csv_round_trip_preserves_strings_and_numbers(spark, tmp_path_factory, values):
    schema = {"text": "string", "id": "int", "number": "double", "again": "string"}
    records = [
        {"text": t, "id": n, "number": x, "again": t} for n, (t, x) in enumerate(values)
    ]
    path = str(tmp_path_factory.mktemp("csv"))
    exports.write_csv(create_df(spark, schema, records), path)
    assert to_records(exports.read_csv(spark, path, schema).orderBy("id")) == records


def test_write_json_overwrites_previous_record(spark, tmp_path):
    exports.write_json(spark, {"version": 1}, str(tmp_path))
    exports.write_json(spark, {"version": 2, "names": ["ü"]}, str(tmp_path))
    assert exports.read_json(spark, str(tmp_path)) == {"version": 2, "names": ["ü"]}


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_when_limit_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3 classes"):
        runtime.collect_bounded(spark.range(4), 3, "classes")
