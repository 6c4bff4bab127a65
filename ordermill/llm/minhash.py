"""Task-local MinHash operations: computing signatures, finding candidates and verifying pairs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from ordermill.llm.batches import (
    lengths_to_offsets,
    iter_slices_by_size,
    split_words,
    is_run_start,
)

_BYTES_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 9


@dataclass(frozen=True)
class MinHash:
    """Detect texts whose ``width``-word shingle sets reach a Jaccard similarity of ``percent``.

    A signature has ``coordinates`` values. Exact similarity is computed only for pairs with enough
    colliding values. A pair exactly at the similarity threshold is missed with a probability below
    ``miss_rate``.
    """

    width: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_rate: float = 2e-6
    seed: int = 0

    def __post_init__(self):
        if (
            self.width < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 256
        ):
            raise ValueError(
                "Needs a width from 1, a percent to 100, and 1 to 256 coordinates."
            )
        if self.min_collisions == 0:
            raise ValueError("Too few coordinates for this similarity and miss rate.")

    @property
    def min_collisions(self) -> int:
        """The collisions required of a candidate pair, derived from the binomial distribution."""
        n, p = self.coordinates, self.percent / 100
        pmf = [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)]
        return int(np.searchsorted(np.cumsum(pmf), self.miss_rate, "right"))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the distinct shingles of each text as 64-bit hashes.

        A text shorter than ``width`` words forms a single shingle, or none if it has no words.
        """
        for batch_slice in iter_slices_by_size(texts, _BYTES_PER_BATCH):
            words = split_words(texts[batch_slice])
            vocab_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(False)), np.uint64
            )
            for start, end in pairwise(words.offsets):
                word_hashes = vocab_hashes[words.codes[start:end]]
                shingles = word_hashes[: max(len(word_hashes) - self.width + 1, 1)]
                for step in range(1, min(self.width, len(word_hashes))):
                    mixed = shingles * np.uint64(0x9E3779B97F4A7C15)
                    shingles = (mixed ^ mixed >> 29) + word_hashes[
                        step : step + len(shingles)
                    ]
                shingles = np.sort(shingles)
                yield shingles[is_run_start(shingles)]

    def sign(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_shingles``, ``signature`` and ``sketch`` for each text.

        Each signature entry packs its coordinate into the lowest byte and its hash value into the
        upper bytes. The sketch keeps one byte per value, so it preserves every true collision but
        adds a few false positives.
        """
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(
            2**64, size=self.coordinates, dtype=np.uint64
        ) | np.uint64(1)
        min_hashes = np.full((len(texts), self.coordinates), 2**64 - 1, np.uint64)
        sizes = np.zeros(len(texts), np.int64)
        for row, shingles in enumerate(self.shingle_sets(texts)):
            sizes[row] = len(shingles)
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None] * permutations
                )
                np.minimum(min_hashes[row], permuted.min(0), out=min_hashes[row])
        entries = (min_hashes << 8 | np.arange(self.coordinates, dtype=np.uint64)).view(
            np.int64
        )
        offsets = lengths_to_offsets(self.coordinates * (sizes > 0))
        signatures = pa.ListArray.from_arrays(offsets, entries[sizes > 0].ravel())
        sketches = pa.array(
            map(bytes, (min_hashes >> 16).astype(np.uint8)), pa.binary()
        )
        fields = {
            "n_shingles": pa.array(sizes),
            "signature": signatures,
            "sketch": sketches,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def match_groups(
        self, sketches: np.ndarray, subgroups: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each row's component root: the first row connected to it by :meth:`matches`."""
        root = np.arange(len(subgroups))
        for left, right in self.matches(sketches, subgroups, offsets):
            while (unmerged := root[left] != root[right]).any():
                pair_roots = root[left[unmerged]], root[right[unmerged]]
                np.minimum.at(root, np.maximum(*pair_roots), np.minimum(*pair_roots))
                while not np.array_equal(root, root[root]):
                    root = root[root]
        return root

    def matches(
        self, sketches: np.ndarray, subgroups: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cross-subgroup row pairs in each posting list that reach ``min_collisions``.

        The lists delimited by ``offsets`` are scanned together. Sketches are compared in two
        stages, and pairs with too many mismatches in the first stage skip the second.
        """
        max_misses = self.coordinates - self.min_collisions
        parts = [
            np.ascontiguousarray(part)
            for part in np.hsplit(sketches, [max_misses * 4 // 3 + 1])
        ]
        list_ends = np.repeat(offsets[1:], np.diff(offsets))
        rows = np.arange(len(subgroups))
        for distance in range(1, np.diff(offsets).max()):
            rows = rows[rows + distance < list_ends[rows]]
            left = rows[subgroups[rows] != subgroups[rows + distance]]
            misses = 0
            for part in parts:
                is_mismatch = part.take(left, axis=0) != part.take(
                    left + distance, axis=0
                )
                misses = misses + is_mismatch.sum(1, dtype=np.int16)
                left = left[misses <= max_misses]
                misses = misses[misses <= max_misses]
            if len(left):
                yield left, left + distance

    def links(
        self,
        texts: pa.Array,
        sketches: np.ndarray,
        subgroups: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield verified cross-subgroup pairs for each group delimited by ``offsets``.

        The pairs form a spanning forest, so each group yields fewer pairs than it has rows. A pair
        is omitted only if previously yielded pairs already connect its rows.
        """
        sets = list(self.shingle_sets(texts))
        min_collisions = self.min_collisions
        for start, end in pairwise(offsets):
            group = slice(start, end)
            for left, right in self._forest(
                sets[group], sketches[group], subgroups[group], min_collisions
            ):
                yield start + left, start + right

    def _forest(
        self,
        sets: Sequence[np.ndarray],
        sketches: np.ndarray,
        subgroups: np.ndarray,
        min_collisions: int,
    ) -> Iterator[tuple[int, int]]:
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        offsets = lengths_to_offsets(sizes)
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        subgroup_ids, subgroup_sizes = np.unique(subgroups, return_counts=True)
        root = np.arange(len(sets))
        unvisited = np.ones(len(sets), bool)
        for row in np.flatnonzero(subgroups != subgroup_ids[subgroup_sizes.argmax()]):
            unvisited[row] = False
            candidates = np.flatnonzero(
                unvisited & (subgroups != subgroups[row]) & (root != root[row])
            )
            candidates = candidates[
                (sketches[candidates] == sketches[row]).sum(1) >= min_collisions
            ]
            if not len(candidates):
                continue
            in_row = np.zeros(len(unique_shingles), bool)
            in_row[shingle_ids[offsets[row] : offsets[row + 1]]] = True
            overlap = np.add.reduceat(
                in_row[shingle_ids], offsets[:-1], dtype=np.int64
            )[candidates]
            verified = candidates[
                100 * overlap
                >= self.percent * (sizes[row] + sizes[candidates] - overlap)
            ]
            matched_roots, first_indices = np.unique(root[verified], return_index=True)
            yield from ((row, other) for other in verified[first_indices])
            root[np.isin(root, matched_roots)] = root[row]
