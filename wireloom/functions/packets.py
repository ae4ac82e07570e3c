"""The session key expression and the TCP flag strings counted per session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ICMP, TCP, UDP = 1, 6, 17

# Flags of the TCP three-way handshake.
SYN, SYN_ACK, ACK = "0x0002", "0x0012", "0x0010"

# Counts match exact flag strings, not bits: a SYN-ACK is not counted as a SYN, and an ECN SYN
# is not counted at all.
COUNTED_FLAGS = {
    "syn": ("0x0002",),
    "ack": ("0x0010", "0x0011", "0x0012", "0x0018", "0x0019"),
    "fin": ("0x0001", "0x0011", "0x0019"),
    "rst": ("0x0004", "0x0014"),
    "psh": ("0x0018", "0x0019"),
}
FLAG_BITS = {"fin": 1, "syn": 2, "rst": 4, "psh": 8, "ack": 16}


def has_flags(*flags: str) -> Column:
    """Return whether ``tcp_flags`` exactly matches one of the given strings."""
    return F.expr(f"tcp_flags IN ({', '.join(map(repr, flags))})")


def flag_count(name: str) -> Column:
    """Return the ``<name>_count`` aggregate for one entry of ``COUNTED_FLAGS``."""
    return F.count_if(has_flags(*COUNTED_FLAGS[name])).alias(f"{name}_count")


def session_key() -> Column:
    """Build the key ``ip:port-ip:port-protocol`` with the bytewise smaller address first.

    Both directions of a session share a key, unless the source and destination IPs are equal.
    Null ports and protocols default to 0.
    """
    src_endpoint = "src_ip, ':', coalesce(src_port, 0)"
    dst_endpoint = "dst_ip, ':', coalesce(dst_port, 0)"
    protocol = "coalesce(protocol, 0)"
    return F.expr(
        f"if(src_ip < dst_ip, concat({src_endpoint}, '-', {dst_endpoint}, '-', {protocol}),"
        f" concat({dst_endpoint}, '-', {src_endpoint}, '-', {protocol}))"
    )
