"""Tests that CLI commands can be chained through their output directories."""

import pytest

from tests import captures
from wireloom import cli
from wireloom.sources.exports import get_latest_export_path
from wireloom.sources.tables import read_table


def test_chained_commands_build_labelled_flows_from_captures(spark, tmp_path, capsys):
    frames = [
        captures.build_link_frame(packet)
        for packet in captures.build_tcp_conversation()
    ]
    (tmp_path / "talk.pcap").write_bytes(captures.build_pcap(frames))
    output_dir = str(tmp_path / "out")
    cli.main(["ingest-captures", str(tmp_path), output_dir])
    cli.main(
        [
            "load-bronze",
            get_latest_export_path(spark, f"{output_dir}/packets_csv"),
            output_dir,
        ]
    )
    cli.main(
        ["rebuild-layers", f"{output_dir}/bronze", output_dir, "--run-id", "first"]
    )
    assert "benign" in capsys.readouterr().out
    assert read_table(spark, f"{output_dir}/gold").select("label").collect() == [
        ("benign",)
    ]


def test_profiles_feature_csv_without_ids(spark, tmp_path):
    lines = ["duration,label", *(f"{n * n},{'ab'[n % 2]}" for n in range(40))]
    (tmp_path / "flows.csv").write_text("\n".join(lines))
    output_dir = str(tmp_path / "out")
    cli.main(["load-features", str(tmp_path / "flows.csv"), output_dir])
    cli.main(["profile", f"{output_dir}/features", output_dir, "--columns", "duration"])
    report_df = spark.read.csv(
        get_latest_export_path(spark, f"{output_dir}/normality_tests"), header=True
    )
    assert report_df.select("feature", "sample_size").collect() == [("duration", "40")]


def test_query_result_is_written_to_output_table(spark, tiny_dir, tmp_path, capsys):
    cli.main(["list-queries"])
    assert "label_summary: The share" in capsys.readouterr().out
    cli.main(["query", "label_summary", tiny_dir, "--output", str(tmp_path)])
    assert read_table(spark, str(tmp_path)).count() == 4


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and f"usage: wireloom {name}" in capsys.readouterr().out
    )
