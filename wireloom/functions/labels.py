"""Ordered labelling rules that assign each session to one of four classes."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MALICIOUS = "malicious"
SUSPICIOUS = "suspicious"
BENIGN = "benign"
BACKGROUND = "background"
LABELS_BY_SEVERITY = (MALICIOUS, SUSPICIOUS, BENIGN, BACKGROUND)


class LabelRule(NamedTuple):
    """A rule that matches when its ``opening`` (handshake) and ``traffic`` SQL predicates hold."""

    name: str
    label: str
    opening: str
    traffic: str


_MATCH_ANY = "true"
_ESTABLISHED = "handshake_complete"
_UNESTABLISHED = "NOT handshake_complete"
_SYN_WITHOUT_HANDSHAKE = f"{_UNESTABLISHED} AND syn_count > 0"
_NO_SYN_NO_HANDSHAKE = f"{_UNESTABLISHED} AND syn_count = 0"

# Labelling rules, numbered from 1. The first match wins; a null predicate never matches.
RULES = (
    LabelRule("port_scan", MALICIOUS, _SYN_WITHOUT_HANDSHAKE, "packet_count < 10"),
    LabelRule(
        "command_and_control",
        MALICIOUS,
        _NO_SYN_NO_HANDSHAKE,
        "packet_count > 100 AND duration > 60",
    ),
    LabelRule(
        "exfiltration", MALICIOUS, _MATCH_ANY, "packet_count > 10000 AND duration > 0"
    ),
    LabelRule(
        "reset_attack", MALICIOUS, _MATCH_ANY, "rst_count > 0 AND packet_count < 5"
    ),
    LabelRule(
        "unstarted_medium",
        SUSPICIOUS,
        _NO_SYN_NO_HANDSHAKE,
        "packet_count BETWEEN 50 AND 100",
    ),
    LabelRule(
        "very_long", SUSPICIOUS, _ESTABLISHED, "duration > 3600 AND packet_count > 1000"
    ),
    LabelRule(
        "high_rate",
        SUSPICIOUS,
        _ESTABLISHED,
        "try_divide(packet_count, duration) > 500",
    ),
    LabelRule(
        "unstarted_small",
        SUSPICIOUS,
        _NO_SYN_NO_HANDSHAKE,
        "packet_count BETWEEN 10 AND 50",
    ),
    LabelRule(
        "clean_close",
        BENIGN,
        _ESTABLISHED,
        "proper_close AND duration BETWEEN 0.1 AND 600 AND packet_count BETWEEN 5 AND 1000",
    ),
    LabelRule(
        "short_exchange",
        BENIGN,
        _ESTABLISHED,
        "packet_count BETWEEN 3 AND 50 AND duration < 10",
    ),
    LabelRule("single_packet", BACKGROUND, _MATCH_ANY, "packet_count = 1"),
    LabelRule(
        "chatter",
        BACKGROUND,
        _UNESTABLISHED,
        "packet_count BETWEEN 2 AND 5 AND duration < 1",
    ),
    LabelRule("unexplained", SUSPICIOUS, _MATCH_ANY, _MATCH_ANY),
)


def _first_matching_rule(get_value: Callable[[LabelRule], str | int]) -> Column:
    branches = (
        f"WHEN {rule.opening} AND {rule.traffic} THEN {get_value(rule)!r}"
        for rule in RULES
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def rule_number() -> Column:
    """Return the 1-based position in ``RULES`` of the first rule that matches a session."""
    return _first_matching_rule(lambda rule: RULES.index(rule) + 1)


def rule_name() -> Column:
    """Return the name of the first rule that matches a session."""
    return _first_matching_rule(lambda rule: rule.name)


def rule_label() -> Column:
    """Return the label of the first rule that matches a session. It is never null."""
    return _first_matching_rule(lambda rule: rule.label)


def severity_order() -> Column:
    """Rank ``label`` from 1 (most severe) to 4 (least severe), or null if it is unknown."""
    position = F.array_position(F.lit(list(LABELS_BY_SEVERITY)), F.col("label"))
    return F.nullifzero(position).cast("int")
