"""Tests for point-in-time URL filtering against a change log replay. All hosts are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta

from tests.llm.corpus import with_conflicting_columns
from wireloom.llm.url_lists import filter_urls, build_validity_intervals
from wireloom.runtime import create_local_dataframe

ACTION_PRECEDENCE = {"remove": 0, "allow": 1, "block": 2}
HOSTS = ["site.test", "a.site.test", "b.a.site.test", "website.test", "other.test"]
PATHS = ["", "/x", "/x/y", "/xy", "/X"]


def day_timestamp(day_offset):
    return datetime(2025, 1, 1) + timedelta(days=day_offset)


def build_intervals(spark, changes):
    ddl = "list_name string, entry string, action string, changed_at timestamp_ntz"
    return build_validity_intervals(
        with_conflicting_columns(
            create_local_dataframe(spark, changes, ddl), "valid_to", "block"
        )
    )


def captures(spark, rows):
    return create_local_dataframe(spark, rows, "url string, fetched_at timestamp_ntz")


def replay_changes(changes, host, path, as_of):
    state = {}
    for name, entry, action, changed_at in sorted(
        changes, key=lambda c: (c[3], ACTION_PRECEDENCE[c[2]])
    ):
        if changed_at <= as_of:
            state[name, entry] = action
    matching_rules = []
    for (name, entry), action in state.items():
        entry_host, *segments = entry.split("/")
        is_match = (
            f".{host}".endswith(f".{entry_host}")
            and path.split("/")[1:][: len(segments)] == segments
        )
        if is_match and action != "remove":
            matching_rules.append(
                (entry_host.count("."), len(segments), action, name, entry)
            )
    *_, action, name, entry = max(matching_rules, default=(None, None, None))
    return name, entry, action, action != "block"


def test_builds_merged_intervals_from_change_log(spark):
    log = [
        (0, "remove"),
        (1, "block"),
        (2, "block"),
        (3, "remove"),
        (4, "remove"),
        (5, "allow"),
    ]
    log += [
        (6, "block"),
        (6, "remove"),
        (6, "allow"),
        (6, "block"),
        (7, "purge"),
        (8, None),
    ]
    changes = [
        ("l", "HTTP://Site.Test.:80/x/?q", action, day_timestamp(n))
        for n, action in log
    ]
    changes += [
        (None, "a.test", "block", day_timestamp(0)),
        ("l", None, "block", day_timestamp(0)),
    ]
    changes += [("l", "", "block", day_timestamp(0)), ("l", "a.test", "block", None)]
    assert sorted(
        map(tuple, build_intervals(spark, changes).collect()), key=lambda row: row[3]
    ) == [
        ("l", "site.test/x", "block", day_timestamp(1), day_timestamp(3)),
        ("l", "site.test/x", "allow", day_timestamp(5), day_timestamp(6)),
        ("l", "site.test/x", "block", day_timestamp(6), None),
    ]


def test_filter_results_match_change_log_replay(spark, like_a_cluster):
    rng = random.Random(0)
    actions = [*ACTION_PRECEDENCE, "remove"]
    entries = [host + path for host in HOSTS[:3] for path in PATHS[:3]]
    changes = [
        (
            rng.choice("ab"),
            rng.choice(entries),
            rng.choice(actions),
            day_timestamp(rng.randrange(20)),
        )
        for _ in range(150)
    ]
    fetches = [
        (host, path, day_timestamp(n))
        for host in HOSTS
        for path in PATHS
        for n in range(-1, 22)
    ]
    fetches += [fetches[5]] * 300
    rows = [
        (f"https://{host}{path}?ref=site.test", fetched_at)
        for host, path, fetched_at in fetches
    ]

    result_df = filter_urls(captures(spark, rows), build_intervals(spark, changes))
    result_df = result_df.select(
        "url", "fetched_at", "list_name", "entry", "action", "kept"
    )
    expected = [
        (*row, *replay_changes(changes, *fetch))
        for row, fetch in zip(rows, fetches, strict=True)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)


def test_handles_edge_case_urls_and_empty_inputs(spark):
    blocklist_df = build_intervals(
        spark, [("l", e, "block", day_timestamp(0)) for e in ("site.test", "[::1]")]
    )
    expected_kept = {
        None: True,
        "": True,
        "not a url": True,
        "http://site.test@other.test/": True,
        "http://site.test.other.test/site.test": True,
        " FTP://user:word@WWW.Site.TEST.:8080#top": False,
        "//site.test/" + "deep/" * 20_000: False,
        "http://[::1]:80/": False,
    }
    rows = [*((url, day_timestamp(0)) for url in expected_kept), ("site.test", None)]
    captures_df = with_conflicting_columns(
        captures(spark, rows), "kept", "entry", "capture", "row"
    )
    result = filter_urls(captures_df, blocklist_df).collect()
    assert {row.url: row.kept for row in result} == expected_kept | {"site.test": True}
    assert {(row["capture"], row["row"]) for row in result} == {("mine", "mine")}
    assert filter_urls(captures_df.limit(0), blocklist_df).collect() == []
    assert all(
        row.kept
        for row in filter_urls(captures_df, build_intervals(spark, [])).collect()
    )
