"""Vectorized word operations on text batches, using flat Arrow and NumPy arrays to avoid per-word Python loops."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times the memory of the input text.
_SLICE_BYTES = 4 * 2**20

_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, each small enough to process as one batch.

    Workers are reused across tasks, so unused Arrow memory is released to the OS after each slice.
    """
    for batch in slices_by_size(text_sizes(texts), max_bytes):
        yield batch
        pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with per-text offsets. Null texts have no words."""
    texts = pc.ascii_trim_whitespace(texts)
    texts = pc.if_else(pc.equal(texts, ""), None, texts)
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.flatten().dictionary_encode(), lengths_to_offsets(
        pc.list_value_length(word_lists).fill_null(0).to_numpy()
    )


def shingle_hashes(word_ids: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per shingle of `width` word ids. Shorter input gives one hash; empty input gives none."""
    num_shingles = max(1, len(word_ids) - width + 1) if len(word_ids) else 0
    word_ids = word_ids.astype(np.uint64, copy=False)
    hashes = np.ones(num_shingles, np.uint64)
    for offset in range(min(width, len(word_ids))):
        hashes *= _HASH_MULTIPLIERS[0]
        hashes ^= hashes >> 32
        hashes += word_ids[offset : offset + num_shingles]
    hashes *= _HASH_MULTIPLIERS[1]
    return hashes.view(np.int64)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array with one element per segment of `values`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (byte_offsets, values))],
    )
