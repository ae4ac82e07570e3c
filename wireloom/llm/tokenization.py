"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wireloom.llm.batches import (
    RaggedArray,
    as_bytes,
    bounds,
    parent_indices,
    local_indices,
    iter_chunk_slices,
    split_words,
)

PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
TOKEN_ID_DTYPE = np.dtype("<u4")
REMEMBERED_BYTES = 32 * 2**20
WORDS_PER_CALL = 1000


def _decode_texts(texts: pa.Array) -> list[str]:
    return [raw.decode(errors="replace") for raw in as_bytes(texts)]


class _TextEncoder:
    """Encoder that tokenizes each text in a single tokenizer call."""

    bytes_at_once = 2**20

    def __init__(self, definition: str) -> None:
        self.encode_one = partial(
            Tokenizer.from_str(definition).encode, add_special_tokens=False
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = [
            np.array(self.encode_one(text).ids, TOKEN_ID_DTYPE)
            for text in _decode_texts(texts)
        ]
        return RaggedArray(
            np.concatenate(ids), np.array([len(token_ids) for token_ids in ids])
        )


class _CachedWordEncoder(_TextEncoder):
    """Encoder that concatenates per-word token ids, calling the tokenizer only for cache misses."""

    bytes_at_once = 8 * 2**20

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self.words = pa.array([], pa.large_string())
        self.ids = pa.array([], pa.large_list(pa.uint32()))

    def _tokenize(self, words: pa.Array) -> Iterator[pa.LargeListArray]:
        for start in range(0, len(words), WORDS_PER_CALL):
            word_batch = _decode_texts(words[start : start + WORDS_PER_CALL])
            encoded = self.encode_one(word_batch, is_pretokenized=True)
            sizes = np.bincount(
                np.array(encoded.word_ids, int), minlength=len(word_batch)
            )
            yield pa.LargeListArray.from_arrays(
                bounds(sizes), np.array(encoded.ids, TOKEN_ID_DTYPE)
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        vocabulary, codes = split_words(texts)
        # Dictionary indices follow first appearance, so cached words keep theirs and new words are appended.
        merged = pa.concat_arrays(
            [self.words, vocabulary.cast(self.words.type)]
        ).dictionary_encode()
        vocab_indices = merged.indices[len(self.words) :]
        new_words = merged.dictionary[len(self.words) :]
        ids = pa.concat_arrays([self.ids, *self._tokenize(new_words)])
        if self.words.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
            self.words, self.ids = merged.dictionary, ids
        word_tokens = ids.take(vocab_indices).take(codes.values)
        text_offsets = word_tokens.offsets.to_numpy()[bounds(codes.sizes)]
        return RaggedArray(word_tokens.flatten().to_numpy(), np.diff(text_offsets))


def _split_into_pieces(
    doc_ids: pa.Array, tokens: RaggedArray, end_id: int, max_length: int
) -> pa.RecordBatch:
    ids = np.insert(tokens.values, bounds(tokens.sizes)[1:], end_id)
    doc_lengths = tokens.sizes + 1
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = parent_indices(piece_counts)
    piece_indices = local_indices(piece_counts)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    byte_offsets = (TOKEN_ID_DTYPE.itemsize * bounds(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )


def tokenize_pieces(
    documents_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int = 4096,
    wordwise: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of up to ``max_length`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, the ``start`` offset within the document,
    ``length``, and ``token_ids`` as little-endian unsigned 32-bit integers. ``tokenizer_path``
    points to a ``tokenizers`` JSON file, which is broadcast to the executors. ``wordwise`` enables
    per-word caching, which is several times faster and gives the same ids provided the tokenizer
    drops whitespace and never merges across it.

    A null or empty text yields the single token ``end_id``. Every row produces its own pieces, even
    with a null or duplicate ``doc_id``. Other columns are ignored.
    """
    sc = documents_df.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    encoder_cls = _CachedWordEncoder if wordwise else _TextEncoder

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse their copy of a broadcast value across tasks, so cache the encoder in it.
        worker_cache = tokenizer_broadcast.value
        for batch in batches:
            encoder = worker_cache["encoder"] = worker_cache.get(
                "encoder"
            ) or encoder_cls(worker_cache["definition"])
            for chunk in iter_chunk_slices(batch["text"], encoder.bytes_at_once):
                doc_ids, texts = batch[chunk].columns
                yield _split_into_pieces(
                    doc_ids, encoder.encode(texts), end_id, max_length
                )
                # Arrow would otherwise retain its peak memory for the lifetime of the worker.
                pa.default_memory_pool().release_unused()

    return documents_df.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        tokenize, PIECES_SCHEMA
    )
