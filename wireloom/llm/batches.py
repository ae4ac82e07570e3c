"""Words and shingles of a batch of texts, as flat arrays, for use inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_CHUNK_BYTES = 4 * 2**20

# For bytes.translate: lower-cases A-Z, and blanks the rest of ASCII except letters and digits.
ALPHANUMERIC_BYTE_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


class RaggedArray(NamedTuple):
    """One list per text: all ``values`` end to end, and the ``sizes`` of the lists."""

    values: np.ndarray
    sizes: np.ndarray

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(bounds(self.sizes), self.values.view(np.int64))


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each list starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """For each value, its place in its list."""
    return np.arange(sizes.sum()) - np.repeat(bounds(sizes)[:-1], sizes)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values with the SplitMix64 finaliser."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[slice]:
    """Cut a batch between texts, into stretches of about ``max_bytes``."""
    starts = bounds(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    cuts = np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist()
    return (slice(*ends) for ends in pairwise([*cuts, len(texts)]))


def as_bytes(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each text, with null read as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """The distinct words between ASCII white space, and each text as indices into them."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = pieces.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    sizes = np.diff(bounds(is_word)[pieces.offsets.to_numpy()])
    return encoded.dictionary, RaggedArray(codes[is_word], sizes)


def hash_words(texts: pa.Array) -> RaggedArray:
    """A 64-bit hash of each word of each text."""
    vocabulary, words = split_words(texts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, as_bytes(vocabulary)), np.uint64)
    return RaggedArray(hashes[words.values], words.sizes)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """A hash of each run of ``width`` words. A shorter text with any word is a single run."""
    padded_starts = bounds(words.sizes + width - 1)
    padded = np.zeros(padded_starts[-1] + width, np.uint64)
    padded[np.repeat(padded_starts[:-1], words.sizes) + local_indices(words.sizes)] = (
        words.values
    )
    weights = splitmix64(np.arange(1, width + 1)) | np.uint64(1)
    sums = sum(padded[i : i - width] * weight for i, weight in enumerate(weights))
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return RaggedArray(
        splitmix64(sums[np.repeat(padded_starts[:-1], sizes) + local_indices(sizes)]),
        sizes,
    )


def distinct(lists: RaggedArray) -> RaggedArray:
    """Each list sorted and without repeats."""
    values = lists.values.copy()
    owner = parent_indices(lists.sizes)
    for start, end in pairwise(bounds(lists.sizes).tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return RaggedArray(
        values[is_new], np.bincount(owner[is_new], minlength=len(lists.sizes))
    )
