"""Verify the integrity of texts and loss masks using only the formatted conversations."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.llm.batches import split_batches_by_size
from ordermill.llm.chat import ChatTemplate

_BRANCH_KEY = ["conv_id", "branch"]
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_BYTES_PER_BATCH = 1 << 22
_ROWS_PER_BATCH = 1 << 12


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests per ``conv_id`` and ``branch`` formatted with ``template``.

    ``turns_sha256`` covers the role and the text of each turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss mask, which may be
    empty. Parts are parsed independently and hashed incrementally in order, so memory use does not
    grow with conversation length.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_columns = {
        "turns": template.turns("formatted"),
        "trained": template.text_under_mask(F.col("formatted"), F.col("loss_spans")),
    }
    parts = (
        chats.repartition("conv_id")
        .sortWithinPartitions(*_BRANCH_KEY, "part")
        .withColumns(parsed_columns)
        .select(
            *_BRANCH_KEY,
            F.array_join(lines, "").cast("binary").alias("lines"),
            F.col("trained").cast("binary"),
            F.size("turns").alias("n_turns"),
            F.length("trained").alias("loss_chars"),
            F.length("formatted").alias("formatted_chars"),
        )
    )
    schema = StructType(
        [*parts.select(_BRANCH_KEY).schema, *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_size(batches, "lines", _BYTES_PER_BATCH)
        rows = (row for chunk in chunks for row in chunk.to_pylist())
        summaries = (
            dict(zip(_BRANCH_KEY, key)) | _summarize_parts(group)
            for key, group in groupby(rows, itemgetter(*_BRANCH_KEY))
        )
        while batch_rows := list(islice(summaries, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return parts.mapInArrow(hash_partition, schema)


def _summarize_parts(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    for part in parts:
        turns_hash.update(part["lines"])
        loss_hash.update(part["trained"])
        for name in _COUNT_COLUMNS:
            counts[name] += part[name]
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
