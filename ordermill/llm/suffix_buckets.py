"""Task-local suffix operations: initial bucket assignment and bucket refinement.

A window is the first ``length`` bytes of a suffix. Its anchor is its q-gram with the lowest hash
(a minimizer: Roberts et al., 2004). Identical windows have the same anchor, and adjacent windows
usually share one, so a run of windows can be shuffled to its anchor's bucket as one short segment.
"""

from typing import NamedTuple

import numpy as np

from ordermill.llm.batches import concat_ranges, is_run_start

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
# Sized so that a batch's hashes fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15


class AnchoredRuns(NamedTuple):
    """Window runs as parallel arrays: ``text`` index, ``[start, end)`` range and anchor ``bucket``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bucket: np.ndarray


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> AnchoredRuns:
    """Group windows into runs that share an anchor. Runs never cross the text boundaries in ``offsets``."""
    return find_runs_with_anchor_offsets(data, offsets, length)[0]


def find_runs_with_anchor_offsets(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[AnchoredRuns, np.ndarray]:
    """Return the runs from :func:`find_anchored_runs` and each anchor's byte offset within its run."""
    batch_results = [(np.zeros(0, np.int64),) * 3]
    for batch_start in range(0, len(data) - length + 1, _WINDOWS_PER_BATCH):
        starts, anchors, buckets = _find_anchors(
            data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1], length
        )
        batch_results.append((batch_start + starts, batch_start + anchors, buckets))
    starts, anchors, buckets = map(np.concatenate, zip(*batch_results))
    is_new_anchor = is_run_start(anchors)
    starts = starts[is_new_anchor]
    anchors = anchors[is_new_anchor]
    buckets = buckets[is_new_anchor]

    bounds = np.sort(np.concatenate([starts, offsets]))
    bounds = bounds[is_run_start(bounds)]
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    ends = np.minimum(bounds[1:], offsets[text_idx + 1] - length + 1)
    has_full_window = bounds[:-1] < ends
    text_idx = text_idx[has_full_window]
    bounds = bounds[:-1][has_full_window]
    ends = ends[has_full_window]
    run_idx = np.searchsorted(starts, bounds, "right") - 1
    return (
        AnchoredRuns(
            text_idx,
            bounds - offsets[text_idx],
            ends - offsets[text_idx],
            buckets[run_idx],
        ),
        anchors[run_idx] - bounds,
    )


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start index of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Uses bucket-pointer refinement (Schürmann and Stoye, 2007). Initial buckets are keyed by the
    first eight bytes. Each pass sorts the non-singleton buckets by the pointers of the suffixes
    that follow the sorted prefix, reusing the previous pass's updates. The input is zero-padded
    at the end.
    """
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = slots = np.arange(len(data))
    keys = _to_uint64_words(np.pad(data, (0, _WORD_BYTES - 1)))
    sorted_depth = _WORD_BYTES
    while True:
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start)
        is_tied = ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        if sorted_depth == depth or not is_tied.any():
            return pointers[: len(data)]
        suffixes = suffixes[is_tied]
        slots = slots[is_tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * len(data) + pointers[suffixes + offset]
        sorted_depth += offset


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return runs of first-occurrence windows as arrays of segment index, start and end."""
    positions = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    buckets = compute_bucket_pointers(data, length)[positions]
    first_positions = np.full(len(data), len(data))
    np.minimum.at(first_positions, buckets, positions)
    positions = positions[first_positions[buckets] == positions]
    run_starts = np.flatnonzero(is_run_start(positions - np.arange(len(positions))))
    segment_idx = np.searchsorted(offsets, positions[run_starts], "right") - 1
    starts = positions[run_starts] - offsets[segment_idx]
    return segment_idx, starts, starts + np.diff(run_starts, append=len(positions))


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, with each new anchor's position and hash.

    An anchor covers at most a third of a window: a longer one would shorten the runs, and a much
    shorter one would recur by chance.
    """
    hashes = _mix_bits(_to_uint64_words(data))
    q = _WORD_BYTES
    while 2 * q <= length / 3:
        hashes = _mix_bits(hashes[:-q] * _HASH_MULTIPLIER + hashes[q:])
        q = 2 * q
    minimizers = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered, qgrams_per_window = 1, length - q + 1
    while covered < qgrams_per_window:
        step = min(covered, qgrams_per_window - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = np.flatnonzero(is_run_start(minimizers))
    anchors = (minimizers[starts] & _LOW_32_BITS_MASK).view(np.int64)
    return starts, anchors, hashes[anchors].view(np.int64)


def _to_uint64_words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a big-endian uint64, preserving lexicographic order."""
    return np.ndarray(len(data) - _WORD_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER
    values ^= values >> 32
    return values
