"""Helpers for processing Arrow batches in bounded-size chunks within a task."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets. Values must be non-null."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of ``data`` into binary values of the given ``lengths``."""
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def iter_slices_by_size(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_bytes``. A larger value gets its own slice."""
    offsets = flatten_bytes(values)[1]
    start = 0
    while start < len(values):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the byte size of ``column``, using :func:`iter_slices_by_size`."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_size(batch[column], max_bytes)
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace. Texts must be non-null."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_code = vocabulary.index(b"").as_py()
    if empty_code >= 0:
        empty_positions = np.flatnonzero(codes == empty_code)
        vocabulary = pa.concat_arrays(
            [vocabulary[:empty_code], vocabulary[empty_code + 1 :]]
        )
        codes = np.delete(codes - (codes > empty_code), empty_positions)
        offsets -= np.searchsorted(empty_positions, offsets)
    return TokenizedTexts(vocabulary, codes, offsets)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_rows: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` to about ``target_rows`` rows without splitting groups.

    Yields each batch with its group offsets. The caller must ensure that group sizes are bounded.
    """
    remainder = None
    for batch in batches:
        for start in range(0, batch.num_rows, target_rows):
            chunk = batch.slice(start, target_rows)
            chunk = (
                chunk if remainder is None else pa.concat_batches([remainder, chunk])
            )
            offsets = np.flatnonzero(
                is_run_start(*[chunk[key].to_numpy() for key in keys])
            )
            if offsets[-1]:
                yield chunk.slice(0, offsets[-1]), offsets
            remainder = chunk.slice(offsets[-1])
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])
