"""Exact substring deduplication using a bucketed suffix array.

Spark builds the initial q-gram buckets from hashes alone. Singleton buckets need no further work,
so unique text is resolved without shuffling it. Members of the remaining buckets are shuffled as
short segments, and tasks refine them to the full window length (see ``suffix_buckets``).

Every stage emits first occurrences rather than duplicates. Any number of copies can therefore be
deduplicated before a shuffle, and any window not emitted as a first occurrence is a duplicate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.numbers import integer_divide
from ordermill.llm.batches import (
    to_binary_array,
    flatten_bytes,
    split_batches_by_size,
    concat_ranges,
    rebatch_by_group,
)
from ordermill.llm.frames import pack_columns, stored, unpack_columns
from ordermill.llm.suffix_buckets import (
    find_anchored_runs,
    find_first_occurrences,
    find_runs_with_anchor_offsets,
)
from ordermill.llm.text import let, null_to_empty
from ordermill.operators.columns import with_column_evaluated_once
from ordermill.operators.joins import union_all

# Document sort key. The variant distinguishes different texts with the same id.
_DOCUMENT_KEY = ["document", "variant"]
# A span is packed as start * 2**32 + end, so span arrays are compact and sort by start.
_SPAN_SCHEMA = "document bigint, variant bigint, span bigint"
_MAX_TEXT_BYTES = 2**31 - 1
_BYTES_PER_BATCH = 1 << 21
_SEGMENTS_PER_BATCH = 1 << 14
_SEGMENTS_PER_REFINE_BATCH = 1 << 11
_PARTS_PER_PASS = 5


def remove_duplicate_substrings(
    documents: DataFrame, length: int = 100, max_bucket: int = 256
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Substrings are matched against the
    original input, may overlap, and never cross documents. Adds ``removed_spans`` (``start`` and
    ``end`` of each maximal run, in UTF-8 bytes), ``kept_bytes``, and ``kept_text``, in which
    partially removed characters appear as U+FFFD.

    Boilerplate causes skew, so a bucket with more than ``max_bucket`` segments is not sent to a
    single task. It is deduplicated, then split using progressively more bytes around its anchor
    until it is small enough. This does not change the result.

    Null text is treated as empty. Rows with the same id and text count as one document and share
    its result. Different texts with the same id are ordered by hash, and null ids sort last.
    """
    if length < 8:
        raise ValueError("Repeats must be at least 8 bytes long.")
    df = pack_columns(
        documents,
        document=F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        variant=F.xxhash64("text"),
        data=null_to_empty("text").cast("binary"),
    )
    texts = df.select(*_DOCUMENT_KEY, "data")
    singleton_runs = stored(
        _merge_spans_by_document(_find_singleton_runs(texts, length))
    )
    segments = stored(
        _build_segments(_with_remaining_windows(texts, singleton_runs, length), length)
    )
    refined_spans = stored(
        _refined(_split_oversized_buckets(segments, length, max_bucket), length)
    )
    singleton_spans = singleton_runs.select(
        *_DOCUMENT_KEY, F.explode("firsts").alias("span")
    )
    first_occurrences = _merge_spans_by_document(singleton_spans.union(refined_spans))

    n_bytes = F.length("data")
    df = _with_remaining_windows(df, first_occurrences, length)
    df = with_column_evaluated_once(
        df, "kept", _find_gaps(_remaining_byte_spans(length), n_bytes)
    )
    deduplicated_text = F.array_join(
        _extract_spans(F.col("kept")).cast("array<string>"), ""
    )
    output_columns = {
        "removed_spans": F.transform(
            _find_gaps(F.col("kept"), n_bytes),
            lambda span: F.struct(
                _start(span).alias("start"), _span_end(span).alias("end")
            ),
        ),
        "kept_bytes": deduplicated_text.cast("binary"),
        "kept_text": F.make_valid_utf8(deduplicated_text),
    }
    return unpack_columns(df.withColumns(output_columns), *output_columns)


def _find_singleton_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the window runs whose anchor is unique in the corpus."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _BYTES_PER_BATCH):
            runs = find_anchored_runs(*flatten_bytes(batch["data"]), length)
            spans = _build_span_batch(batch, runs.text, runs.start, runs.end)
            yield spans.append_column("bucket", pa.array(runs.bucket))

    return (
        texts.mapInArrow(assign_buckets, f"{_SPAN_SCHEMA}, bucket bigint")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("runs"),
            *[F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "span")],
        )
        .filter(F.col("runs") == 1)
    )


def _build_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return each run in ``others`` with its bucket and bytes, deduplicated within each batch.

    ``lead`` is the byte offset of the anchor within the run's first window.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "data", _BYTES_PER_BATCH):
            data, offsets = flatten_bytes(batch["data"])
            runs, anchor_offsets = find_runs_with_anchor_offsets(data, offsets, length)
            for chunk_start in range(0, len(runs.text), _SEGMENTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SEGMENTS_PER_BATCH)
                text, start, end, bucket = (field[chunk] for field in runs)
                sizes = end - start + length - 1
                content = to_binary_array(
                    data[concat_ranges(offsets[text] + start, sizes)], sizes
                )
                spans = _build_span_batch(batch, text, start, end).append_column(
                    "bucket", pa.array(bucket)
                )
                spans = spans.append_column(
                    "lead", pa.array(anchor_offsets[chunk], pa.int32())
                )
                yield _deduplicate_segments(spans.append_column("data", content))

    passages = F.arrays_zip(
        F.col("others").alias("span"),
        _extract_spans(_remaining_byte_spans(length)).alias("data"),
    )
    candidates = texts.select(*_DOCUMENT_KEY, F.inline(passages))
    return candidates.mapInArrow(
        extract_segments, f"{_SPAN_SCHEMA}, bucket bigint, lead int, data binary"
    )


def _split_oversized_buckets(
    segments: DataFrame, length: int, max_bucket: int
) -> DataFrame:
    """Split oversized buckets iteratively, processing only those still oversized on each pass.

    The first pass only deduplicates segments, which is enough for many buckets. Once segments are
    split into single windows, they share a bucket only through hash collisions.
    """
    bounded_dfs, width = [], length * _PARTS_PER_PASS
    while width > 1:
        oversized = stored(
            segments.groupBy("bucket").count().filter(F.col("count") > max_bucket)
        )
        if oversized.isEmpty():
            break
        bounded_dfs.append(segments.join(oversized, "bucket", "left_anti"))
        segments = segments.join(oversized, "bucket", "left_semi")
        width = max(width // _PARTS_PER_PASS, 1)
        if width < length:
            segments = _split_segments(segments, length, width)
        first_occurrence = F.min(F.struct(*_DOCUMENT_KEY, "span")).alias("first")
        deduplicated = segments.groupBy("bucket", "lead", "data").agg(first_occurrence)
        segments = stored(deduplicated.select("first.*", "bucket", "lead", "data"))
    return union_all([*bounded_dfs, segments])


def _split_segments(segments: DataFrame, length: int, width: int) -> DataFrame:
    """Split segments where the anchor offset crosses a multiple of ``width``, and rebucket the parts.

    All windows in a part share a core of ``length - width + 1`` bytes, whose position depends only
    on the anchor offset. Identical windows have the same offset and core, so they still share a
    bucket.
    """
    anchor_offset = F.col("lead")
    data = F.col("data")
    span = F.col("span")
    part = F.col("part")
    last_anchor_offset = anchor_offset - (F.length(data) - length)
    parts = F.sequence(
        *[
            integer_divide(offset, width).cast("int")
            for offset in (last_anchor_offset, anchor_offset)
        ]
    )
    core_start = anchor_offset - part * width
    core = data.substr(core_start + 1, F.lit(length - width + 1))
    start = F.greatest(core_start - width + 1, F.lit(0))
    end = F.least(core_start, F.length(data) - length) + 1
    return segments.withColumn("part", F.explode(parts)).select(
        *_DOCUMENT_KEY,
        _pack_span(_start(span) + start, _start(span) + end).alias("span"),
        F.xxhash64("bucket", part, core).alias("bucket"),
        (anchor_offset - start).alias("lead"),
        data.substr(start + 1, end - start + length - 1).alias("data"),
    )


def _refined(segments: DataFrame, length: int) -> DataFrame:
    """Return the first-occurrence spans within each size-bounded bucket."""

    def refine_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(
            batches, ["bucket"], _SEGMENTS_PER_REFINE_BATCH
        ):
            batch = _deduplicate_segments(batch)
            buckets = batch["bucket"].dictionary_encode().indices.to_numpy()
            is_singleton = np.bincount(buckets)[buckets] == 1
            yield batch.select([*_DOCUMENT_KEY, "span"]).filter(is_singleton)
            if not is_singleton.all():
                batch = batch.filter(~is_singleton)
                yield _build_span_batch(
                    batch,
                    *find_first_occurrences(*flatten_bytes(batch["data"]), length),
                )

    return (
        segments.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(refine_buckets, _SPAN_SCHEMA)
    )


def _deduplicate_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Return the first occurrence of each distinct segment, in corpus order."""
    segments = segments.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEY, "span")]
    )
    codes = segments["data"].dictionary_encode().indices.to_numpy()
    return segments.take(np.unique(codes, return_index=True)[1])


def _build_span_batch(
    batch: pa.RecordBatch, text: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Convert row-relative offsets to document spans. Rows may be whole documents or segments."""
    base_offset = (
        batch["span"].to_numpy()[text] >> 32 if "span" in batch.column_names else 0
    )
    spans = pa.array((base_offset + start) << 32 | (base_offset + end))
    return batch.select(_DOCUMENT_KEY).take(text).append_column("span", spans)


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into ``firsts``, merging adjacent spans."""
    max_offset = F.lit(_MAX_TEXT_BYTES)
    merged_spans = _find_gaps(_find_gaps(F.col("spans"), max_offset), max_offset)
    grouped = spans.groupBy(*_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return grouped.select(*_DOCUMENT_KEY, merged_spans.alias("firsts"))


def _with_remaining_windows(
    texts: DataFrame, first_occurrences: DataFrame, length: int
) -> DataFrame:
    """Add ``others``: the window spans not covered by a document's ``firsts``."""
    remaining = _find_gaps(
        F.coalesce("firsts", F.array()), F.length("data") - length + 1
    )
    return texts.join(
        first_occurrences.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    ).withColumn("others", remaining)


def _find_gaps(spans: Column, limit: Column) -> Column:
    """Return the ranges between 0 and ``limit`` not covered by the sorted ``spans``."""
    starts = F.array_prepend(F.transform(spans, _span_end), 0)
    ends = F.array_append(F.transform(spans, _start), limit)
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.when(start < end, _pack_span(start, end))
    )
    return F.array_compact(gaps)


def _pack_span(start: Column, end: Column) -> Column:
    return F.shiftleft(start.cast("long"), 32) + end


def _start(span: Column) -> Column:
    return F.shiftright(span, 32).cast("int")


def _span_end(span: Column) -> Column:
    return span.bitwiseAND(0xFFFFFFFF).cast("int")


def _remaining_byte_spans(length: int) -> Column:
    return F.transform("others", lambda span: span + length - 1)


def _extract_spans(spans: Column) -> Column:
    """Extract the bytes of each span from ``data``.

    Uses ``let`` because Spark would otherwise copy the whole text each time the lambda reads it.
    """

    def slice_bytes(data: Column) -> Column:
        return F.transform(
            spans,
            lambda span: data.substr(_start(span) + 1, _span_end(span) - _start(span)),
        )

    return let(F.col("data"), slice_bytes)
