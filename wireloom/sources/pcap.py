"""Parse record boundaries in classic pcap files, the only sequential step of decoding.

These functions run on executors and only locate and extract frames. Protocol headers are decoded
in Spark SQL by ``wireloom.operators.frames``.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem

SUFFIX = ".pcap"
ETHERNET, RAW_IP, LINUX_COOKED = 1, 101, 113
FILE_HEADER_BYTES, RECORD_HEADER_BYTES = 24, 16

# On-disk magic number -> (byte order, timestamp ticks per second).
_MAGIC_NUMBERS = {
    bytes.fromhex("a1b2c3d4"): (">", 10**6),
    bytes.fromhex("d4c3b2a1"): ("<", 10**6),
    bytes.fromhex("a1b23c4d"): (">", 10**9),
    bytes.fromhex("4d3cb2a1"): ("<", 10**9),
}
_BATCH_BYTES = 2**22

FILE_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size_bytes": pa.int64()})
BLOCK_TYPE = pa.struct(
    {"start": pa.int64(), "stop": pa.int64(), "first_frame": pa.int64()}
)
INDEX_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "error": pa.string(),
        "packets": pa.int64(),
        "wire_bytes": pa.int64(),
        "size_bytes": pa.int64(),
        "blocks": pa.list_(BLOCK_TYPE),
    }
)
SPLIT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "file_bytes": pa.binary(), "block": BLOCK_TYPE}
)
FRAME_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "link_type": pa.int32(),
        "frame_number": pa.int64(),
        "frame_time_epoch": pa.float64(),
        "wire_length": pa.int64(),
        "frame": pa.binary(),
    }
)


class CorruptCaptureError(Exception):
    """Raised when a capture cannot be decoded. The message is the error code shown in reports."""


class PcapHeader(NamedTuple):
    """Record format, timestamp resolution and link type parsed from a pcap file header."""

    record_format: str
    ticks_per_second: int
    link_type: int


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to a PyArrow file system and the path within it."""
    if path.startswith("/"):
        return LocalFileSystem(), path
    return FileSystem.from_uri(quote(path, safe=":/@"))


def _open(capture: dict[str, Any]) -> pa.NativeFile:
    if "file_bytes" in capture:
        return pa.BufferReader(capture["file_bytes"])
    fs, path = resolve_filesystem(capture["file_path"])
    return fs.open_input_file(path)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        yield from batch.to_pylist()


def _read_header(source: pa.NativeFile) -> PcapHeader:
    header = source.read_at(FILE_HEADER_BYTES, 0)
    if len(header) < FILE_HEADER_BYTES or header[:4] not in _MAGIC_NUMBERS:
        raise CorruptCaptureError("bad_header")
    byte_order, ticks_per_second = _MAGIC_NUMBERS[header[:4]]
    (link_type,) = struct.unpack_from(f"{byte_order}I", header, 20)
    if link_type not in (ETHERNET, RAW_IP, LINUX_COOKED):
        raise CorruptCaptureError("unsupported_link")
    return PcapHeader(f"{byte_order}4I", ticks_per_second, link_type)


def _build_block_index(
    source: pa.NativeFile, file_size: int, block_bytes: int
) -> dict[str, Any]:
    """Scan record headers to index a file into record-aligned blocks of about ``block_bytes``."""
    blocks = []
    packet_count = 0
    wire_bytes = 0
    start = FILE_HEADER_BYTES
    try:
        unpack = struct.Struct(_read_header(source).record_format).unpack_from
        while start < file_size:
            data, offset = source.read_at(min(block_bytes, file_size - start), start), 0
            first_frame, max_header_offset = (
                packet_count + 1,
                len(data) - RECORD_HEADER_BYTES,
            )
            while offset <= max_header_offset:
                _, _, captured_length, wire_length = unpack(data, offset)
                offset += RECORD_HEADER_BYTES + captured_length
                packet_count += 1
                wire_bytes += wire_length
            if offset == 0 or start + offset > file_size:
                raise CorruptCaptureError("truncated")
            blocks.append(
                {"start": start, "stop": start + offset, "first_frame": first_frame}
            )
            start += offset
    except CorruptCaptureError as exc:
        return {"error": str(exc), "packets": 0, "wire_bytes": 0, "blocks": []}
    return {
        "error": None,
        "packets": packet_count,
        "wire_bytes": wire_bytes,
        "blocks": blocks,
    }


def _iter_frames(
    source: pa.NativeFile, file_path: str, block: dict[str, int]
) -> Iterator[tuple]:
    record_format, ticks_per_second, link_type = _read_header(source)
    unpack = struct.Struct(record_format).unpack_from
    data = source.read_at(block["stop"] - block["start"], block["start"])
    offset, frame_number = 0, block["first_frame"]
    while offset + RECORD_HEADER_BYTES <= len(data):
        seconds, subsecond_ticks, captured_length, wire_length = unpack(data, offset)
        offset += RECORD_HEADER_BYTES + captured_length
        timestamp = (seconds * ticks_per_second + subsecond_ticks) / ticks_per_second
        yield file_path, link_type, frame_number, timestamp, wire_length, data[
            offset - captured_length : offset
        ]
        frame_number += 1
    if offset != len(data):
        raise CorruptCaptureError("truncated")


def list_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the pcap files in each ``folder`` non-recursively, including empty and hidden files."""
    for row in _iter_rows(batches):
        fs, path = resolve_filesystem(row["folder"])
        captures = [
            {
                "file_path": f"{row['folder']}/{entry.base_name}",
                "size_bytes": entry.size,
            }
            for entry in fs.get_file_info(FileSelector(path, allow_not_found=True))
            if entry.type == FileType.File and entry.base_name.endswith(SUFFIX)
        ]
        yield pa.RecordBatch.from_pylist(captures, FILE_LISTING_SCHEMA)


def index_files(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each capture's validation error (if any), totals and independently readable blocks."""
    for batch in batches:
        entries = []
        for capture in batch.to_pylist():
            with _open(capture) as source:
                entries.append(
                    capture
                    | _build_block_index(source, capture["size_bytes"], block_bytes)
                )
        yield pa.RecordBatch.from_pylist(entries, INDEX_SCHEMA)


def cut_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each archived capture into one standalone pcap per entry in ``blocks``."""
    for capture in _iter_rows(batches):
        data = capture["file_bytes"]
        for block in capture["blocks"]:
            split_bytes = (
                data[:FILE_HEADER_BYTES] + data[block["start"] : block["stop"]]
            )
            split_block = block | {"start": FILE_HEADER_BYTES, "stop": len(split_bytes)}
            row = capture | {"file_bytes": split_bytes, "block": split_block}
            yield pa.RecordBatch.from_pylist([row], SPLIT_SCHEMA)


def split_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extract frames from each row's ``block``, or from the whole file if no block is given.

    Corrupt files are skipped when read whole. A corrupt block raises ``CorruptCaptureError``.
    """
    buffered_frames, buffered_bytes = [], 0
    for capture in _iter_rows(batches):
        full_file_block = {
            "start": FILE_HEADER_BYTES,
            "stop": capture.get("size_bytes"),
            "first_frame": 1,
        }
        block = capture.get("block", full_file_block)
        try:
            with _open(capture) as source:
                buffered_frames += list(
                    _iter_frames(source, capture["file_path"], block)
                )
        except CorruptCaptureError:
            if block is full_file_block:
                continue
            raise
        buffered_bytes += block["stop"] - block["start"]
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffered_frames)), schema=FRAME_SCHEMA)
            buffered_frames, buffered_bytes = [], 0
    if buffered_frames:
        yield pa.record_batch(list(zip(*buffered_frames)), schema=FRAME_SCHEMA)
