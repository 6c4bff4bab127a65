"""Detection of hot keys that would overload a single task.

The detected keys only affect how rows are partitioned, never results.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.sizes import (
    estimate_size_bytes,
    is_file_scan,
    is_broadcastable,
    get_shuffle_partitions,
)

# A hot key accounts for at least 0.1% of a table or this many bytes of key data, whichever is less.
HOT_KEY_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 20_000
SAMPLE_BYTES = 128 * 1024
# Spark overestimates join sizes by orders of magnitude; this floor guards against an empty sample.
MIN_SAMPLE_FRACTION = 1e-4


class KeySkewProfile:
    """Hot values for one or more ``keys`` of a table, computed lazily in a single job.

    A value is hot if sampling suggests it would fill half a shuffle partition on its own. Each key
    has fewer than ``MAX_HOT_KEYS`` hot values. Small tables report none and are not scanned.
    """

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self._keys = [[key] if isinstance(key, str) else list(key) for key in keys]
        self._rows = rows.select(
            *dict.fromkeys(name for key in self._keys for name in key)
        )

    def hot_hashes(self, *key_cols: str) -> list[int]:
        """Return the ``xxhash64`` of each hot value for one of the profiled keys."""
        return [
            key_hash
            for key_index, key_hash in self._hot
            if self._keys[key_index] == list(key_cols)
        ]

    @cached_property
    def _hot(self) -> list[tuple[int, int]]:
        rows, num_keys = self._rows, len(self._keys)
        if is_broadcastable(rows, share=0.1):
            return []
        size_bytes = max(estimate_size_bytes(rows), 1)
        size_based_limit = max(
            size_bytes // HOT_KEY_BYTES if is_file_scan(rows) else 0, 1000
        )
        max_candidates = num_keys * min(
            2 * get_shuffle_partitions(rows), size_based_limit, MAX_HOT_KEYS
        )
        sample_fraction = min(num_keys * SAMPLE_BYTES / size_bytes, 1.0)
        hashes = F.array(*[F.xxhash64(*key) for key in self._keys])
        top_counts = (
            rows.sample(max(sample_fraction, MIN_SAMPLE_FRACTION), seed=0)
            .select(F.posexplode(hashes).alias("place", "hash"))
            .groupingSets([["place", "hash"], []], "place", "hash")
            .count()
            .orderBy(F.desc("count"))
            .take(max_candidates + 1)
        )
        counts = {
            (key_index, key_hash): count for key_index, key_hash, count in top_counts
        }
        total_count = counts.pop((None, None), 0)
        return [
            candidate
            for candidate, count in counts.items()
            if count * max_candidates > total_count
        ]


def deterministic_row_id(rows: DataFrame) -> Column:
    """Return an ID that can distinguish exact duplicates and is stable across task retries.

    File scans have a deterministic row order, so the row position is used. After a shuffle or from
    any other source, order is not guaranteed and only the partition ID is stable.
    """
    return (
        F.monotonically_increasing_id()
        if is_file_scan(rows)
        else F.spark_partition_id()
    )


def split_hot_keys(
    rows: DataFrame, key: str, keys_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-hot-key and hot-key rows. The latter is ``None`` if no key is hot.

    ``keys_df`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to sample.
    """
    hot_hashes = KeySkewProfile(rows if keys_df is None else keys_df, key).hot_hashes(
        key
    )
    if not hot_hashes:
        return rows, None
    is_hot = F.xxhash64(key).isin(hot_hashes)
    return rows.filter(~is_hot), rows.filter(is_hot)


def deduplicate_hot_key_rows(
    rows: DataFrame, key: str, keys_df: DataFrame | None = None
) -> DataFrame:
    """Drop exact duplicate rows for hot keys, before a sort by ``key`` that ignores duplicates.

    A plain ``distinct`` would also work, but would add a shuffle for all other rows.
    """
    non_hot_df, hot_df = split_hot_keys(rows, key, keys_df)
    return non_hot_df if hot_df is None else non_hot_df.unionByName(hot_df.distinct())
