"""Decode link, IP, TCP and UDP headers from captured bytes, in Spark SQL.

Each layer's header is sliced from the frame. It is null if the frame uses another protocol or is
truncated, and that null propagates to the header's fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wireloom.functions.packets import TCP, UDP
from wireloom.runtime import add_codegen_barrier
from wireloom.sources.pcap import ETHERNET, RAW_IP

_IPV4_TYPE = "0800"
_IPV6_TYPE = "86DD"
_VLAN_TYPES = ("8100", "88A8")
_IPV4_BYTES = 20
_IPV6_BYTES = 40
_TCP_BYTES = 20
_UDP_BYTES = 8

# In hex, a TCP option is either the NOP padding byte 01, or a kind, a length and length - 2 bytes.
_SIZED_OPTION_PATTERN = "|".join(
    f"{size:02X}.{{{2 * (size - 2)}}}" for size in range(2, 41)
)
_PRECEDING_OPTIONS_PATTERN = f"^(?:01|(?!0[01])..(?:{_SIZED_OPTION_PATTERN}))*?"


def _slice_bytes_sql(data: str, offset: str | int, width: str | int) -> str:
    return f"substring({data}, {offset} + 1, {width})"


def _read_uint_sql(data: str, offset: str | int, width: int) -> str:
    """Return SQL that reads an unsigned big-endian integer."""
    return f"bigint(conv(hex({_slice_bytes_sql(data, offset, width)}), 16, 10))"


def _extract_header_sql(condition: str, offset: str, width: int) -> str:
    in_bounds = f"length(frame) >= {offset} + {width}"
    return f"CASE WHEN {condition} AND {in_bounds} THEN {_slice_bytes_sql('frame', offset, width)} END"


def _format_ipv4_sql(address: str) -> str:
    octets = (f"shiftright({address}, {shift}) & 255" for shift in (24, 16, 8, 0))
    return "concat(" + ", '.', ".join(octets) + ")"


def _extract_option_sql(pattern: str) -> str:
    """Return SQL that extracts the hex capture group from the first matching TCP option."""
    return f"regexp_extract(options, '{_PRECEDING_OPTIONS_PATTERN}{pattern}')"


def _locate_ip(frames: DataFrame) -> DataFrame:
    """Add the IP header and its offset ``ip_at``, skipping the link header and VLAN tags."""
    type_offset = f"if(link_type = {ETHERNET}, 12, 14)"
    vlan_pattern = f"^(?:(?:{'|'.join(_VLAN_TYPES)})....)*+"
    vlan_bytes = f"length(regexp_extract(hex(substring(frame, {type_offset} + 1)), '{vlan_pattern}', 0)) DIV 2"
    has_vlan = f"hex({_slice_bytes_sql('frame', type_offset, 2)}) IN {_VLAN_TYPES}"
    ip_offset = f"if(link_type = {RAW_IP}, 0, {type_offset} + 2 + if({has_vlan}, int({vlan_bytes}), 0))"

    def matches_ether_type(ether_type: str) -> str:
        return f"(link_type = {RAW_IP} OR {_slice_bytes_sql('frame', 'ip_at - 2', 2)} = X'{ether_type}')"

    # The first byte holds the IP version and, for IPv4, the header length in words.
    is_ipv4 = (
        f"{matches_ether_type(_IPV4_TYPE)} AND first_byte BETWEEN {0x45} AND {0x4F}"
    )
    is_ipv6 = (
        f"{matches_ether_type(_IPV6_TYPE)} AND first_byte BETWEEN {0x60} AND {0x6F}"
    )
    return (
        frames.selectExpr("*", f"{ip_offset} AS ip_at")
        .selectExpr("*", f"int({_read_uint_sql('frame', 'ip_at', 1)}) AS first_byte")
        .selectExpr(
            "*",
            f"{_extract_header_sql(is_ipv4, 'ip_at', _IPV4_BYTES)} AS ipv4",
            f"{_extract_header_sql(is_ipv6, 'ip_at', _IPV6_BYTES)} AS ipv6",
        )
    )


def _locate_transport(frames: DataFrame) -> DataFrame:
    """Add the TCP or UDP header directly after the IP header (null for non-initial fragments)."""
    is_first_fragment = f"{_read_uint_sql('ipv4', 6, 2)} & {0x1FFF} = 0"
    ipv4_bytes = "(first_byte & 15) * 4"
    return (
        frames.selectExpr(
            "*",
            f"{_read_uint_sql('ipv4', 12, 4)} AS ipv4_source",
            f"{_read_uint_sql('ipv4', 16, 4)} AS ipv4_target",
            f"if({is_first_fragment}, {_read_uint_sql('ipv4', 9, 1)}, {_read_uint_sql('ipv6', 6, 1)}) AS carried",
            f"ip_at + if(ipv4 IS NULL, {_IPV6_BYTES}, {ipv4_bytes}) AS transport_at",
            f"nvl({_read_uint_sql('ipv4', 2, 2)} - {ipv4_bytes}, {_read_uint_sql('ipv6', 4, 2)}) AS ip_payload",
        )
        .selectExpr(
            "*",
            f"{_extract_header_sql(f'carried = {TCP}', 'transport_at', _TCP_BYTES)} AS tcp",
            f"{_extract_header_sql(f'carried = {UDP}', 'transport_at', _UDP_BYTES)} AS udp",
        )
        .selectExpr(
            "*", f"int(shiftright({_read_uint_sql('tcp', 12, 1)}, 4)) * 4 AS tcp_bytes"
        )
    )


def decode_headers(frames: DataFrame) -> DataFrame:
    """Decode each frame's packet fields, leaving TCP seq, ack and window values raw.

    ``wireloom.operators.tcp`` uses the ``raw_`` columns, ``window_shift`` and the binary ``sender``
    and ``receiver`` endpoints to make those values relative to the connection.
    """
    options = _slice_bytes_sql(
        "frame", f"transport_at + {_TCP_BYTES}", f"tcp_bytes - {_TCP_BYTES}"
    )
    src_addr = f"coalesce({_slice_bytes_sql('ipv4', 12, 4)}, {_slice_bytes_sql('ipv6', 8, 16)})"
    dst_addr = f"coalesce({_slice_bytes_sql('ipv4', 16, 4)}, {_slice_bytes_sql('ipv6', 24, 16)})"
    headers = _locate_transport(_locate_ip(frames)).selectExpr(
        "*", f"CASE WHEN tcp_bytes > {_TCP_BYTES} THEN hex({options}) END AS options"
    )
    return add_codegen_barrier(headers.drop("frame")).selectExpr(
        "file_path",
        "frame_number",
        "frame_time_epoch",
        "try_cast(wire_length AS int) AS frame_len",
        f"{_format_ipv4_sql('ipv4_source')} AS ip_src",
        f"{_format_ipv4_sql('ipv4_target')} AS ip_dst",
        f"int({_read_uint_sql('ipv4', 8, 1)}) AS ip_ttl",
        f"int({_read_uint_sql('ipv4', 9, 1)}) AS ip_proto",
        f"int({_read_uint_sql('tcp', 0, 2)}) AS tcp_srcport",
        f"int({_read_uint_sql('tcp', 2, 2)}) AS tcp_dstport",
        "int(if(ip_payload < tcp_bytes, 0, ip_payload - tcp_bytes)) AS tcp_len",
        f"concat('0x0', lower(substring(hex({_slice_bytes_sql('tcp', 12, 2)}), 2))) AS tcp_flags",
        f"int(conv({_extract_option_sql('0204(....)')}, 16, 10)) AS tcp_options_mss_val",
        f"nullif({_extract_option_sql('(0402)')}, '') AS tcp_options_sack_perm",
        f"int({_read_uint_sql('udp', 0, 2)}) AS udp_srcport",
        f"int({_read_uint_sql('udp', 2, 2)}) AS udp_dstport",
        f"{_read_uint_sql('tcp', 4, 4)} AS raw_seq",
        f"{_read_uint_sql('tcp', 8, 4)} AS raw_ack",
        f"int({_read_uint_sql('tcp', 13, 1)}) AS raw_flags",
        f"int({_read_uint_sql('tcp', 14, 2)}) AS raw_window",
        f"int(conv({_extract_option_sql('0303(..)')}, 16, 10)) AS window_shift",
        f"concat({src_addr}, {_slice_bytes_sql('tcp', 0, 2)}) AS sender",
        f"concat({dst_addr}, {_slice_bytes_sql('tcp', 2, 2)}) AS receiver",
    )
