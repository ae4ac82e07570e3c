"""Builders for pcap test files, and a sequential reference decoder to compare results against."""

import socket
import struct
from fractions import Fraction

from wireloom import schemas

FIN, SYN, RST, PSH, ACK = 1, 2, 4, 8, 16
MSS_1460 = b"\x02\x04\x05\xb4"
SACK = b"\x04\x02"
PAD = b"\x01"


def build_window_scale_option(shift):
    return bytes([3, 3, shift])


def build_tcp_segment(
    sport, dport, flags, seq=0, ack=0, window=1000, options=b"", payload=0
):
    options += bytes(-len(options) % 4)
    data_offset = 5 + len(options) // 4
    fixed_header = struct.pack(
        ">HHIIHH4x", sport, dport, seq, ack, data_offset << 12 | flags, window
    )
    return fixed_header + options + bytes(payload)


def build_udp_header(sport, dport):
    return struct.pack(">HHH2x", sport, dport, 8)


def build_ipv4_packet(src, dst, protocol, payload, ttl=64, fragment=0, options=b""):
    header_len = 20 + len(options)
    fixed_header = struct.pack(
        ">BxH2xHBB2x",
        0x40 | header_len // 4,
        header_len + len(payload),
        fragment,
        ttl,
        protocol,
    )
    return (
        fixed_header + socket.inet_aton(src) + socket.inet_aton(dst) + options + payload
    )


def build_ipv6_packet(src, dst, protocol, payload):
    addresses = b"".join(
        socket.inet_pton(socket.AF_INET6, address) for address in (src, dst)
    )
    return (
        struct.pack(">B3xHBB", 0x60, len(payload), protocol, 64) + addresses + payload
    )


def build_link_frame(packet, link=1, vlans=(), ether_type=None):
    if link == 101:
        return packet
    ether_type = ether_type or (0x0800 if packet[0] >> 4 == 4 else 0x86DD)
    vlan_tags = b"".join(struct.pack(">HH", tpid, 7) for tpid in vlans)
    return (
        bytes(12 if link == 1 else 14)
        + vlan_tags
        + struct.pack(">H", ether_type)
        + packet
    )


def build_pcap(frames, link=1, order="<", nanos=False, snap=65535, start=1_751_846_400):
    """Build a pcap file with frames spaced 250 ms apart."""
    ticks_per_second = 10**9 if nanos else 10**6
    parts = [
        struct.pack(
            f"{order}IHH8xII", 0xA1B23C4D if nanos else 0xA1B2C3D4, 2, 4, snap, link
        )
    ]
    for i, frame in enumerate(frames):
        seconds, fraction = divmod(
            start * ticks_per_second + i * ticks_per_second // 4, ticks_per_second
        )
        parts += [
            struct.pack(f"{order}4I", seconds, fraction, len(frame[:snap]), len(frame))
        ]
        parts += [frame[:snap]]
    return b"".join(parts)


def build_tcp_conversation(client="10.0.0.9", server="10.0.0.10", port=5000, seq=1000):
    """Build the IP packets for a TCP handshake with window scaling, a request and a FIN."""

    def build_client_packet(*args, **kwargs):
        return build_ipv4_packet(
            client, server, 6, build_tcp_segment(port, 80, *args, **kwargs)
        )

    def build_server_packet(*args, **kwargs):
        return build_ipv4_packet(
            server, client, 6, build_tcp_segment(80, port, *args, **kwargs), ttl=128
        )

    seq_after_syn = (seq + 1) % 2**32
    seq_after_request = (seq + 101) % 2**32
    return [
        build_client_packet(
            SYN, seq, options=MSS_1460 + SACK + PAD + build_window_scale_option(2)
        ),
        build_server_packet(
            SYN | ACK, 7000, seq_after_syn, options=build_window_scale_option(3)
        ),
        build_client_packet(ACK, seq_after_syn, 7001),
        build_client_packet(PSH | ACK, seq_after_syn, 7001, payload=100),
        build_server_packet(FIN | ACK, 7001, seq_after_request),
    ]


def read_records(data):
    """Parse a pcap file into (error, link type, records of (timestamp, wire length, frame))."""
    for order in "<>":
        if len(data) >= 24 and struct.unpack_from(f"{order}I", data)[0] in (
            0xA1B2C3D4,
            0xA1B23C4D,
        ):
            break
    else:
        return "bad_header", None, []
    magic, link = struct.unpack_from(f"{order}I16xI", data)
    if link not in (1, 101, 113):
        return "unsupported_link", link, []
    records, offset = [], 24
    while offset < len(data):
        if offset + 16 > len(data):
            return "truncated", link, []
        seconds, fraction, captured_len, wire_len = struct.unpack_from(
            f"{order}4I", data, offset
        )
        frame = data[offset + 16 : offset + 16 + captured_len]
        offset = offset + 16 + captured_len
        if len(frame) < captured_len:
            return "truncated", link, []
        timestamp = seconds + Fraction(
            fraction, 10**6 if magic == 0xA1B2C3D4 else 10**9
        )
        records.append((float(timestamp), wire_len, frame))
    return None, link, records


def _parse_network_layer(frame, link, row):
    """Set the IPv4 fields in ``row`` and return (src, dst, protocol, payload, payload length)."""
    version = frame[0] >> 4 if frame else None
    if link != 101:
        frame = frame[12 if link == 1 else 14 :]
        while frame[:2] in (b"\x81\x00", b"\x88\xa8"):
            frame = frame[4:]
        version = {b"\x08\x00": 4, b"\x86\xdd": 6}.get(frame[:2])
        frame = frame[2:]
    if version == 4 and len(frame) >= 20 and 0x45 <= frame[0] <= 0x4F:
        header_len = (frame[0] & 15) * 4
        total_len, fragment, ttl, protocol, src, dst = struct.unpack_from(
            ">2xH2xHBB2x4s4s", frame
        )
        src = socket.inet_ntoa(src)
        dst = socket.inet_ntoa(dst)
        row.update(ip_src=src, ip_dst=dst, ip_ttl=ttl, ip_proto=protocol)
        return (
            src,
            dst,
            None if fragment & 0x1FFF else protocol,
            frame[header_len:],
            total_len - header_len,
        )
    if version == 6 and len(frame) >= 40 and frame[0] >> 4 == 6:
        payload_len, protocol, src, dst = struct.unpack_from(">4xHBx16s16s", frame)
        return src, dst, protocol, frame[40:], payload_len
    return None, None, None, b"", 0


def _parse_tcp_options(data):
    options = {}
    while data and data[0] != 0:
        if data[0] == 1:
            data = data[1:]
        elif len(data) >= 2 and 2 <= data[1] <= len(data):
            options.setdefault((data[0], data[1]), int.from_bytes(data[2 : data[1]]))
            data = data[data[1] :]
        else:
            break
    return options


def decode(file_path, data):
    """Decode a pcap file into one row per packet."""
    _, link, records = read_records(data)
    rows, base_seq, window_scale = [], {}, {}
    for frame_number, (timestamp, wire_len, frame) in enumerate(records, 1):
        row = dict.fromkeys(schemas.PACKET) | {"file_path": file_path}
        row.update(
            frame_number=frame_number, frame_time_epoch=timestamp, frame_len=wire_len
        )
        rows.append(row)
        src, dst, protocol, payload, payload_len = _parse_network_layer(
            frame, link, row
        )
        if protocol == 17 and len(payload) >= 8:
            row["udp_srcport"], row["udp_dstport"] = struct.unpack_from(">HH", payload)
        if protocol != 6 or len(payload) < 20:
            continue
        sport, dport, seq, ack, flags, window = struct.unpack_from(">HHIIHH", payload)
        header_len = (flags >> 12) * 4
        options = _parse_tcp_options(payload[20:header_len])
        flow_key = (src, sport, dst, dport)
        reverse_key = (dst, dport, src, sport)
        if flags & SYN:
            base_seq[flow_key], window_scale[flow_key] = seq, options.get((3, 3))
        elif None not in (window_scale.get(flow_key), window_scale.get(reverse_key)):
            window <<= min(window_scale[flow_key], 14)
        base_seq.setdefault(flow_key, seq - 1)
        row.update(
            tcp_srcport=sport,
            tcp_dstport=dport,
            tcp_len=max(0, payload_len - header_len),
            tcp_flags=f"0x{flags & 0xFFF:04x}",
            tcp_window_size=window,
            tcp_seq=(seq - base_seq[flow_key]) % 2**32,
            tcp_ack=(
                (ack - base_seq.setdefault(reverse_key, ack - 1)) % 2**32
                if flags & ACK
                else 0
            ),
            tcp_options_mss_val=options.get((2, 4)),
            tcp_options_sack_perm="0402" if (4, 2) in options else None,
        )
    return rows
