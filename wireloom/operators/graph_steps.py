"""Partition-local graph algorithms that avoid running one Spark job per hop."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

EDGES_AT_ONCE = 500_000


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_AT_ONCE:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _encode_hosts(edges: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    endpoints = pa.concat_arrays(
        edges["src"].chunks + edges["dst"].chunks
    ).dictionary_encode()
    return endpoints.dictionary, *endpoints.indices.to_numpy().reshape(2, -1)


def propose_leaders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each host to the minimum-priority host in its connected component, per edge chunk."""
    for edges in _chunk_batches(batches):
        hosts, src, dst = _encode_hosts(edges)
        priority = np.empty(len(hosts), np.int64)
        priority[src], priority[dst] = edges["src_priority"], edges["dst_priority"]
        priority_order = np.argsort(priority)
        rank = np.argsort(priority_order)
        src = rank[src]
        dst = rank[dst]
        parent = np.arange(len(hosts))
        while (parent[src] != parent[dst]).any():
            roots = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        leaders = priority_order[parent[rank]]
        proposals = {
            "ip": hosts,
            "leader": hosts.take(leaders),
            "priority": priority[leaders],
        }
        yield pa.record_batch(proposals)


def advance_exposure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate exposure from each source's ``since`` time, yielding improved times per chunk."""
    for edges in _chunk_batches(batches):
        hosts, src, dst = _encode_hosts(edges)
        initial_exposed_at = np.full(len(hosts), np.inf)
        initial_exposed_at[src] = edges["since"].fill_null(np.inf)
        src_order = np.argsort(src)
        offsets = np.searchsorted(src[src_order], np.arange(len(hosts) + 1))
        targets = dst[src_order]
        times = edges["time"].to_numpy()[src_order]

        exposed_at = initial_exposed_at.copy()
        heap = sorted(
            (exposed_at[host], host) for host in np.flatnonzero(np.isfinite(exposed_at))
        )
        while heap:
            since, host = heapq.heappop(heap)
            if since > exposed_at[host]:
                continue
            outgoing = slice(offsets[host], offsets[host + 1])
            for target, time in zip(
                targets[outgoing].tolist(), times[outgoing].tolist()
            ):
                if since <= time < exposed_at[target]:
                    exposed_at[target] = time
                    heapq.heappush(heap, (time, target))
        updated = exposed_at < initial_exposed_at
        yield pa.record_batch(
            {"ip": hosts.filter(updated), "exposed_at": exposed_at[updated]}
        )
