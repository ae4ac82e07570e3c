"""Tests for findings and the malicious session graph. The malformed evidence JSON is synthetic."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, index_by_key, to_records, run_sql
from wireloom.jobs.findings import AnomalyStore
from wireloom.operators import incidents
from wireloom.operators.constraints import SEVERITIES
from wireloom.operators.findings import get_current_findings, is_strict_json
from wireloom.operators.incidents import connected_components, compute_earliest_exposure
from wireloom.plans.definitions import load_sql_definition
from wireloom.runtime import create_local_dataframe
from wireloom.sources.datasets import load
from wireloom.sources.tables import Table, read_table


def is_parseable(text):
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


def test_json_validation_matches_strict_parser(spark):
    tokens = [
        *'[]{},:" \t\n\\-+.01eé',
        '"a"',
        '"\\u00e9"',
        "'a'",
        "null",
        "NaN",
        "true",
        "/**/",
    ]
    rng = random.Random(5)
    texts = {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(20_000)}
    texts |= {
        '{"a": 1, "a": 2}',
        '{"a": 1,}',
        "1] [2",
        "1,2] [3",
        "1e999",
        "﻿1",
        '"\\ud800"',
    }
    texts |= {
        '{"a": ["\x01"]}',
        '{"a": ["\\x"]}',
        "1\x00",
        json.dumps({"long": "x" * 100_000}),
    }
    texts_df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    validity_by_text = dict(
        texts_df.select("text", is_strict_json(F.col("text"))).collect()
    )
    assert {
        text for text in texts if validity_by_text[text] != is_parseable(text)
    } == set()


def test_loading_findings_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    findings_df = load(spark, awkward_dir, "anomaly_findings")
    store = AnomalyStore(spark, str(tmp_path))
    for predicate in ("day(detected_at) >= 9", "nvl(day(detected_at), 0) < 9", "true"):
        stored_df = store.load(findings_df.filter(predicate))
    assert_same_rows(stored_df, get_current_findings(findings_df))
    assert_same_rows(read_table(spark, store.anomalies.path), stored_df)
    for table in (store.anomalies, store.rejected):
        assert table.read_tagged([table.history()[-1].tag]).count() == 0
    assert store.rejected.read().select("reason").distinct().count() == 4


def test_rule_findings_aggregate_attacks_per_host(spark, awkward_dir, tmp_path):
    anomaly_types = ["port_scan", "command_and_control", "exfiltration", "reset_attack"]
    sessions = to_records(
        run_sql(awkward_dir, load_sql_definition("labelled_sessions"))
    )
    session_counts = Counter(row["src_ip"] for row in sessions)
    attacks = defaultdict(list)
    for row in sessions:
        if row["rule_no"] <= 4:
            attacks[row["src_ip"], anomaly_types[row["rule_no"] - 1]].append(row)

    store = AnomalyStore(spark, str(tmp_path))
    for _ in range(2):
        store.record_rule_findings(load(spark, awkward_dir, "session_archive"))
    findings = index_by_key(store.anomalies.read(), "src_ip", "anomaly_type")
    assert findings.keys() == attacks.keys()
    for (host, anomaly_type), rows in attacks.items():
        finding = findings[host, anomaly_type]
        assert finding["anomaly_score"] == len(rows)
        assert finding["confidence"] == pytest.approx(len(rows) / session_counts[host])
        assert json.loads(finding["evidence"]) == {
            "sessions": len(rows),
            "targets": len({row["dst_ip"] for row in rows}),
            "example": min(row["session_id"] for row in rows),
        }
    sorted_by_score = sorted(
        findings.values(), key=lambda finding: finding["anomaly_score"]
    )
    severity_ranks = [
        SEVERITIES.index(finding["severity"]) for finding in sorted_by_score
    ]
    assert severity_ranks == sorted(severity_ranks)


def test_connected_components_handles_long_chains_and_isolated_hosts(
    spark, like_a_cluster
):
    edges = [(f"{chain}{n}", f"{chain}{n + 1}") for chain in "ab" for n in range(200)]
    edges.append(("c", "c"))
    members = to_records(
        connected_components(
            create_local_dataframe(spark, edges, "src string, dst string")
        )
    )
    sizes = Counter((row["ip"][0], row["leader"]) for row in members)
    assert (
        sorted(sizes.values()) == [1, 201, 201]
        and len({component_id for _, component_id in sizes}) == 3
    )


def test_multi_hop_exposure_propagates_forward_in_time_in_few_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(incidents, "_task_count", lambda *_: 8)
    append_calls, original_append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda *args: append_calls.append(args) or original_append(*args),
    )
    chain = [(f"h{n}", f"h{n + 1}", 10.0 + n // 2) for n in range(2000)]
    irrelevant_edges = [
        ("h5", "too early", 11.0),
        ("backwards", "h0", 50.0),
        ("h9", "h1", 99.0),
    ]
    shuffled_edges = random.Random(0).sample(
        chain + irrelevant_edges, len(chain + irrelevant_edges)
    )
    contacts_df = create_local_dataframe(
        spark, shuffled_edges, "src string, dst string, time double"
    ).repartition(9)
    seeds_df = create_local_dataframe(
        spark, [("h0", 10.0), ("h3", 500.0)], "ip string, exposed_at double"
    )
    expected = {"h0": 10.0} | {dst: time for _, dst, time in chain}
    assert dict(compute_earliest_exposure(contacts_df, seeds_df).collect()) == expected
    assert 2 < len(append_calls[1:]) <= 8 + 1
