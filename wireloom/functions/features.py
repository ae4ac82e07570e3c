"""Feature definitions and named feature sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wireloom import schemas

ALL_FEATURES = tuple(schemas.FEATURES)

# Features that remain after pruning highly correlated ones.
REDUCED_FEATURES = (
    "log_packet_count",
    "duration",
    "bytes_per_second",
    "syn_ratio",
    "ack_ratio",
    "rst_ratio",
    "fin_ratio",
    "ttl_mean",
    "ttl_std",
    "window_std",
    "sack_present",
    "is_burst",
)

# These leak the label: a model trained on them learns the label rules, not traffic behaviour.
LEAKING_FEATURES = ("syn_ratio", "ack_ratio", "rst_ratio", "fin_ratio", "sack_present")
BEHAVIOURAL_FEATURES = tuple(
    name for name in REDUCED_FEATURES if name not in LEAKING_FEATURES
)

BURST_PACKETS_PER_SECOND = 100

# Features computed from session columns. The others are session columns of the same name.
_DERIVED = {
    "log_packet_count": "log10(double(packet_count) + 1)",
    "packets_per_second": "try_divide(packet_count, duration)",
    "bytes_per_second": "try_divide(total_bytes, duration)",
    "syn_ratio": "try_divide(syn_count, packet_count)",
    "ack_ratio": "try_divide(ack_count, packet_count)",
    "rst_ratio": "try_divide(rst_count, packet_count)",
    "fin_ratio": "try_divide(fin_count, packet_count)",
    "mss_present": "mss IS NOT NULL",
    "sack_present": "sack_permitted",
    "is_burst": f"try_divide(packet_count, duration) > {BURST_PACKETS_PER_SECOND}",
}


def session_feature(name: str) -> Column:
    """Return the expression that computes one of the 18 features from session columns."""
    return F.expr(f"{_DERIVED.get(name, name)} AS {name}")


def numeric_feature(name: str) -> Column:
    """Cast a feature to double: booleans become 0 or 1, and NaN and infinities become null."""
    value = f"double(`{name}`)"
    return F.expr(f"CASE WHEN abs({value}) < double('inf') THEN {value} END")
