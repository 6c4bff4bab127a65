"""Convert reply trees into formatted training conversations with a loss mask.

Ancestors are resolved by pointer doubling, so a tree of depth ``d`` takes ``log2(d)`` self-joins.
These joins carry only ids and scores. The best leaves of each tree are then expanded into one row
per path step using the same ancestor pointers, and the message text is joined in last.

No row holds an unbounded path: long conversations are split into parts with a capped turn count.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.frames import stored
from ordermill.llm.text import let, null_to_empty
from ordermill.operators.joins import lookup_join, union_all

TURNS_PER_PART = 256
_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch", "leaf_id", "score"]


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which each turn is ``opening``, role, ``separator``, text and ``closing``.

    Within roles and texts, these three markers and the ``reserved`` strings are escaped with a
    backslash after their first character, and existing backslashes are doubled. This prevents a
    text from injecting a turn, and removing the escape characters restores the original.
    """

    opening: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = (self.opening, self.separator, self.closing)
        if any(len(token) < 2 or "\\" in token for token in (*markers, *self.reserved)):
            raise ValueError(
                "A control string has two characters or more, and no backslash."
            )
        if any(marker[0] in other[1:] for marker in markers for other in markers):
            raise ValueError(
                "The first character of a marker may not occur inside a marker."
            )
        if sum(
            other.startswith(marker) for marker in markers for other in markers
        ) > len(markers):
            raise ValueError("No marker may begin with another.")

    def escape(self, text: Column | str) -> Column:
        control_tokens = (self.opening, self.separator, self.closing, *self.reserved)
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        ]
        return F.regexp_replace(
            null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(body: Column) -> Column:
            role = F.substring_index(body, self.separator, 1)
            text = F.substring_index(
                F.substring_index(body, self.separator, -1), self.closing, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        bodies = F.filter(
            F.split(formatted, re.escape(self.opening)), lambda _, index: index > 0
        )
        return F.transform(bodies, parse_turn)

    def text_under_mask(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""

        def extract_spans(data: Column) -> Column:
            return F.transform(
                spans,
                lambda span: data.substr(span["start"] + 1, span["length"]).cast(
                    "string"
                ),
            )

        return self.unescape(
            F.array_join(let(formatted.cast("binary"), extract_spans), "")
        )


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Select and format the top ``branches`` root-to-leaf paths of each conversation.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths rank by mean score, then by length, then by lowest leaf id.
    Returns ``conv_id``, ``branch`` (1-based), ``leaf_id``, ``score``, ``part``, ``formatted`` and
    ``loss_spans``: the ``start`` (0-based) and ``length`` of each text to train on, in UTF-8 bytes.

    A path of up to ``part_turns`` turns produces one row, with ``part`` 0. Longer paths are split
    into parts that are formatted in parallel; concatenating them gives the full conversation.

    A null role or text is treated as empty and a null score as 0. A null ``conv_id`` is a valid
    key. A message with a null or unknown parent is a root. Messages with a null id or a cycle among
    their ancestors are excluded. Rows with the same ids are deduplicated, keeping the first in sort
    order.
    """
    messages = _wrap_null_safe_key(messages).dropna(subset="message_id")
    min_content = F.min(F.struct("parent_id", _score_or_zero(), "role", "text")).alias(
        "content"
    )
    contents = messages.groupBy(*_MESSAGE_KEY).agg(min_content)
    steps = contents.join(_select_best_paths(messages, branches), _MESSAGE_KEY)
    return _format_branches(_unwrap_null_safe_key(steps), template, part_turns)


def format_turn_log(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format a flat log of ``conv_id``, ``turn``, ``role`` and ``text`` rows as conversations.

    The output matches :func:`format_reply_trees`. Every row, including duplicates, is treated as a
    reply to the previous one. Ties on ``turn`` are broken by role and text, and null turns sort
    last. Each conversation is numbered in a single task, using a sort that can spill to disk.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    conv_window = Window.partitionBy("conv_id")

    # A chain has the same shape in any order, so its paths are found without reading the texts.
    row_number = F.row_number().over(conv_window.orderBy("turn"))
    edge_columns = {
        "message_id": row_number,
        "parent_id": F.nullif(row_number - 1, F.lit(0)),
        "score": F.lit(0.0),
    }
    steps = _unwrap_null_safe_key(
        _select_best_paths(
            _wrap_null_safe_key(turns).withColumns(edge_columns), branches=1
        )
    )

    # Sorting each step right after its message shuffles the texts once; a join would do it 3 times.
    sort_keys = (
        F.asc_nulls_last("turn"),
        F.asc_nulls_last("role"),
        null_to_empty("text"),
    )
    row_number = F.row_number().over(conv_window.orderBy("branch", *sort_keys))
    content = F.lag(F.struct("role", "text")).over(
        conv_window.orderBy("message_id", "branch")
    )
    steps = (
        union_all([turns, steps])
        .withColumn("message_id", F.coalesce("message_id", row_number))
        .withColumn("content", content)
        .filter(F.col("branch").isNotNull())
    )
    return _format_branches(steps, template, part_turns)


def _wrap_null_safe_key(df: DataFrame) -> DataFrame:
    """Wrap ``conv_id`` in a struct to make it a null-safe join key."""
    return df.withColumn("conv_id", F.struct("conv_id"))


def _unwrap_null_safe_key(df: DataFrame) -> DataFrame:
    return df.withColumn("conv_id", F.col("conv_id.conv_id"))


def _score_or_zero() -> Column:
    return F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")


def _select_best_paths(messages: DataFrame, branches: int) -> DataFrame:
    """Return the ``message_id`` and ``depth`` (0 at the root) of each step in the top branches."""
    edges = messages.groupBy(*_MESSAGE_KEY).agg(
        F.min(F.struct("parent_id", _score_or_zero())).alias("link")
    )
    edges = stored(edges.select(*_MESSAGE_KEY, "link.*"))
    levels = _build_ancestor_levels(edges)
    return stored(_steps(stored(_select_best_leaves(edges, levels, branches)), levels))


def _build_ancestor_levels(messages: DataFrame) -> list[DataFrame]:
    """Build ancestor lookup tables by pointer doubling.

    Level ``k`` holds the ``length`` and ``total`` score of the path of up to ``2 ** k`` messages
    ending at each message. ``above`` is the next ancestor. Once it is null, the path is complete
    and is left out of later levels.
    """
    level = messages.select(
        *_MESSAGE_KEY,
        F.col("parent_id").alias("above"),
        F.lit(1).cast("long").alias("length"),
        F.col("score").alias("total"),
    )
    levels = [level]
    is_pending = F.col("above").isNotNull()
    pending_count = level.filter(is_pending).count()
    prev_pending_count = None
    # If an iteration completes no path, only paths with cycles remain.
    while pending_count not in (0, prev_pending_count):
        known_paths = union_all(
            [level, *[df.filter(~is_pending) for df in levels[:-1]]]
        )
        ancestors = known_paths.toDF(
            "conv_id", "above", "next_above", "more_length", "more_total"
        )
        level = stored(
            lookup_join(
                level.filter(is_pending), ancestors, ["conv_id", "above"]
            ).select(
                *_MESSAGE_KEY,
                F.col("next_above").alias("above"),
                (F.col("length") + F.zeroifnull("more_length")).alias("length"),
                (F.col("total") + F.zeroifnull("more_total")).alias("total"),
            )
        )
        levels.append(level)
        pending_count, prev_pending_count = (
            level.filter(is_pending).count(),
            pending_count,
        )
    return levels


def _select_best_leaves(
    messages: DataFrame, levels: list[DataFrame], branches: int
) -> DataFrame:
    """Return the top ``branches`` leaves of each conversation.

    Spark applies the limit within each task before the shuffle, however wide a tree is.
    """
    parents = messages.select(
        "conv_id", F.col("parent_id").alias("message_id")
    ).distinct()
    complete_paths = union_all(levels).filter(F.col("above").isNull())
    rank_window = Window.partitionBy("conv_id").orderBy(
        F.desc("score"), F.desc("length"), "leaf_id"
    )
    return (
        lookup_join(complete_paths, parents, _MESSAGE_KEY, "left_anti")
        .withColumns(
            {"leaf_id": F.col("message_id"), "score": F.col("total") / F.col("length")}
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
        .select(*_BRANCH_COLUMNS, "message_id", (F.col("length") - 1).alias("depth"))
    )


def _steps(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Expand each leaf into its path, halving the jump size to visit each ancestor exactly once.

    A leaf is added at its longest possible jump, so a deep tree adds no work for shallower ones.
    """
    depth = F.col("depth")
    steps = leaves.limit(0)
    for exponent, level in reversed(list(enumerate(levels[:-1]))):
        jump = 2**exponent
        current = F.struct("message_id", "depth")
        ancestor = F.struct(
            F.col("above").alias("message_id"), (depth - jump).alias("depth")
        )
        steps = (
            steps.union(leaves.filter(depth.between(jump, 2 * jump - 1)))
            .join(
                level.select(*_MESSAGE_KEY, "above").dropna(subset="above"),
                _MESSAGE_KEY,
                "left",
            )
            .select(*_BRANCH_COLUMNS, F.inline(F.array(current, ancestor)))
            .filter(depth >= 0)
        )
    return steps.union(leaves.filter(depth == 0))


def _format_branches(
    steps: DataFrame, template: ChatTemplate, part_turns: int
) -> DataFrame:
    """Format the message ``content`` of each step, returning one row per branch and part."""
    if part_turns < 1:
        raise ValueError("A part holds at least one turn.")
    role = F.col("content.role")
    text = F.col("content.text")
    header = F.concat(
        F.lit(template.opening), template.escape(role), F.lit(template.separator)
    )
    part_window = Window.partitionBy(*_BRANCH_COLUMNS, "part").orderBy("depth")
    length = F.octet_length("body")
    start = (
        F.sum(F.octet_length("turn")).over(part_window)
        - len(template.closing.encode())
        - length
    )
    span = F.struct(start.cast("int").alias("start"), length.alias("length"))
    turns = F.sort_array(F.collect_list(F.struct("depth", "turn")))["turn"]
    loss_spans = F.collect_list(F.when(F.col("is_trained"), F.col("span")))
    return (
        steps.withColumn("part", F.floor(F.col("depth") / part_turns))
        .withColumns(
            {"body": template.escape(text), "is_trained": role == template.trained_role}
        )
        .withColumn("turn", F.concat(header, "body", F.lit(template.closing)))
        .withColumn("span", span)
        .groupBy(*_BRANCH_COLUMNS, "part")
        .agg(
            F.array_join(turns, "").alias("formatted"),
            F.sort_array(loss_spans).alias("loss_spans"),
        )
    )
