"""Extract the ordered packets of malicious sessions as evidence for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom import schemas
from wireloom.functions.labels import MALICIOUS, rule_label, rule_number
from wireloom.operators.joins import lookup_join
from wireloom.operators.ordering import add_row_numbers
from wireloom.operators.sessions import SESSION_KEY, get_ip_packets, sessionize
from wireloom.runtime import stage


def extract_malicious_packets(packets: DataFrame) -> DataFrame:
    """Return all packets of malicious sessions, with the session key and matching ``rule_no``.

    ``packet_no`` starts at 1 and is ordered by time (nulls last), then id. ``from_initiator`` is
    true if the source matches that of packet 1, and ``gap_seconds`` is the time since the previous
    packet. Attacks are often the longest sessions, so their sort is distributed to avoid skew.
    """
    session_key = F.struct(*SESSION_KEY).alias("session")
    flagged = sessionize(packets).filter(rule_label() == MALICIOUS)
    flagged = flagged.select(
        session_key, rule_number().alias("rule_no"), F.expr("src_ip AS initiator")
    )
    malicious_packets = lookup_join(
        get_ip_packets(packets).withColumn("session", session_key),
        stage(flagged),
        ["session"],
    )
    malicious_packets = malicious_packets.selectExpr(
        "id",
        "session",
        "rule_no",
        "ip_src = initiator AS from_initiator",
        *schemas.PACKET,
    )
    order = [F.asc_nulls_last("frame_time_epoch"), "id"]
    numbered = stage(
        add_row_numbers(malicious_packets, ["session"], order, "packet_no")
    )
    previous = numbered.selectExpr(
        "session", "packet_no + 1 AS packet_no", "frame_time_epoch AS last"
    )
    return numbered.join(previous, ["session", "packet_no"], "left").selectExpr(
        *("id", "session.*", "rule_no", "packet_no", "from_initiator"),
        "frame_time_epoch - last AS gap_seconds",
        *schemas.PACKET,
    )
