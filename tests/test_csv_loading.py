"""Tests for loading packet and feature CSV files. The malformed lines are synthetic."""

import pytest

from tests import captures
from tests.helpers import SimulatedCrash, index_by_key, to_records, settings, stop
from wireloom import runtime, schemas
from wireloom.jobs.ingest import BronzeStore, audit_exports, load_feature_files
from wireloom.jobs.layers import LayerStore
from wireloom.operators import csv_records
from wireloom.sources.tables import read_table
from wireloom.sources.text import read_lines


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_line_numbers_are_preserved_across_input_splits(spark, inbox):
    (inbox / "a + b%20.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 3001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        lines = to_records(read_lines(spark, [str(inbox)]))
    assert sorted(line["line_no"] for line in lines) == list(range(1, 3001))
    assert all(line["line_text"] == str(line["line_no"]) for line in lines)
    assert lines[0]["file_path"].endswith("/in/a + b%20.csv")


def test_matches_columns_by_name_and_quarantines_bad_lines(
    spark, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "LINES_PER_RUN", 4)
    (inbox / "B.csv").write_bytes(
        b"ip.src,extra,ip.ttl,ip.ttl\r\n a ,x,64.0,junk\r\n\r\n,x,,\r\n"
    )
    invalid_lines = [
        "64.5,b",
        "1e2,b",
        " 64,b",
        "2147483648,b",
        "ip.ttl,ip.src",
        "64,b,c",
        "64",
    ]
    (inbox / "a.csv").write_text(
        "\n".join(["ip.ttl,ip.src", "-1,b", *invalid_lines, "-1,b"])
    )
    store = BronzeStore(spark, str(tmp_path / "out"))
    store.load_files([str(inbox)])

    loaded_df = (
        store.packets.read().orderBy("id").select("id", "ip_src", "ip_ttl", "frame_len")
    )
    assert loaded_df.collect() == [
        (1, " a ", 64, None),
        (2, None, None, None),
        (3, "b", -1, None),
        (4, "b", -1, None),
    ]
    reasons = ["bad_number"] * 5 + ["wrong_field_count"] * 2
    quarantined_df = store.bad_lines().orderBy("line_no").select("line_text", "reason")
    assert quarantined_df.collect() == list(zip(invalid_lines, reasons, strict=True))


def test_files_are_loaded_exactly_once_across_reruns_and_crashes(
    spark, inbox, tmp_path, monkeypatch
):
    store = BronzeStore(spark, str(tmp_path / "out"))
    (inbox / "b.csv").write_text("frame.len\n1\n2\n")
    initial_rows = store.load_files([str(inbox)]).collect()

    (inbox / "a.csv").write_text("frame.len\n3\nbad\n")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(store.packets, "append", stop)
        store.load_files([str(inbox)])
    assert store.load_files([str(inbox)]).select("id", "frame_len").collect() == [
        (3, 3)
    ]
    assert store.load_files([str(inbox)]).count() == 0
    assert sorted(store.packets.read().collect())[:2] == sorted(initial_rows)
    assert (store.loaded_files().count(), store.bad_lines().count()) == (2, 1)


def test_feature_files_accept_all_supported_boolean_encodings(spark, inbox, tmp_path):
    valid_lines = ["a,T,1e-3", "b,true,+2", "c,1.0,-.5", "d,False,", "e,0,3E2", "f,,7"]
    invalid_lines = ["g,yes,1", "h,t,NaN", "i,t,1,5", "j, t,1", "k,t,1d"]
    (inbox / "gold.csv").write_text(
        "\n".join(["flow_id,is_burst,duration", *valid_lines, "", *invalid_lines])
    )
    features = index_by_key(
        load_feature_files(spark, [str(inbox)], str(tmp_path / "out")), "flow_id"
    )
    assert {
        key: (row["is_burst"], row["duration"]) for key, row in features.items()
    } == {
        "a": (1, 0.001),
        "b": (1, 2),
        "c": (1, -0.5),
        "d": (0, None),
        "e": (0, 300),
        "f": (None, 7),
    }
    quarantined = to_records(read_table(spark, str(tmp_path / "out" / "bad_lines")))
    assert sorted(row["line_text"] for row in quarantined) == invalid_lines


def test_hidden_files_and_long_paths_are_loaded_and_staged_once(
    spark, inbox, tmp_path, monkeypatch
):
    for frame_len, name in enumerate(
        [".w.csv", "_x.csv", "y" * 200 + ".csv", "_notes.txt"], 1
    ):
        (inbox / name).write_text(f"frame.len\r\n{frame_len}")
    workspace_calls = []
    original_new_workspace = runtime.new_workspace
    monkeypatch.setattr(
        runtime,
        "new_workspace",
        lambda *args: workspace_calls.append(args) or original_new_workspace(*args),
    )

    store = BronzeStore(spark, str(tmp_path / "out"))
    loaded_df = store.load_files([str(inbox)])
    assert sorted(loaded_df.select("id", "frame_len").collect()) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert len(workspace_calls) == 1
    assert store.load_files([str(inbox / "_x.csv")]).count() == 0


def test_load_and_audit_treat_bom_as_part_of_first_column_name(spark, inbox, tmp_path):
    lines = ["\ufeffip.ttl,frame.len", "junk,1", "64,2"]
    (inbox / "a.csv").write_text("\n".join(lines), encoding="utf-8")
    assert [row.line_text for row in read_lines(spark, [str(inbox)]).collect()] == lines

    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    lines_df = runtime.create_local_dataframe(
        spark, rows, schemas.to_ddl(schemas.TEXT_LINES)
    )
    loaded_df = BronzeStore(spark, str(tmp_path / "out")).load_files([str(inbox)])
    assert (
        loaded_df.count()
        == audit_exports(lines_df, str(tmp_path / "audit")).first().good_lines
        == 2
    )


def test_id_sequence_continues_from_table_built_from_captures(spark, inbox, tmp_path):
    frames = [
        captures.build_link_frame(packet)
        for packet in captures.build_tcp_conversation()
    ]
    (inbox / "talk.pcap").write_bytes(captures.build_pcap(frames))
    LayerStore(spark, str(tmp_path)).rebuild_from_folders([str(inbox)])
    store = BronzeStore(spark, str(tmp_path))
    for name, text in (("empty.csv", "frame.len\n"), ("more.csv", "frame.len\n60\n")):
        (inbox / name).write_text(text)
        store.load_files([str(inbox)])
    assert sorted(row.id for row in store.packets.read().collect()) == list(
        range(1, len(frames) + 2)
    )
