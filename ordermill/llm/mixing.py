"""Temperature-based source mixing under a token budget, using only built-in Spark functions.

A source with share ``p`` of all tokens is weighted in proportion to ``p ** exponent``: 1 keeps the
natural distribution and 0 makes it uniform. Each source is hashed into blocks, and each epoch reads
the blocks in a new order until the source's quota is reached. Finding that cutoff shuffles only
token counts; the number of times each document is read is then computed row by row.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermill.llm.frames import pack_columns, stored, unpack_columns
from ordermill.llm.text import WORD, null_to_empty, index_range
from ordermill.operators.joins import lookup_join
from ordermill.operators.ordering import with_running_totals

DEFAULT_FLATTENING = 0.75
_SEARCH_PASSES = 3
_BISECTIONS_PER_PASS = 7


def mix_sources(
    documents: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    block_tokens: int = 1 << 15,
    seed: int = 0,
    token_count: Column | None = None,
) -> DataFrame:
    """Resample documents by ``source``, returning one row per occurrence in the training mix.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` bits, or until a
    source would exceed ``max_epochs`` epochs. By default the target lies ``DEFAULT_FLATTENING`` of
    the way from the natural distribution to the uniform one, ``budget`` is the size of the corpus,
    and ``token_count`` counts words. Each source meets its quota to within half a document.

    Adds ``n_tokens``, the source's ``weight``, ``epoch`` (zero-based), ``block`` and ``position``
    (0 to 1). Ordering by position keeps blocks together and spreads each source evenly over the
    training run.

    Null is treated as a regular source. A null or empty text has no tokens and is sampled with its
    block; a source without any tokens gets no weight and no rows. Rows with the same id and text
    each count, and are included or excluded together. Raises ``ValueError`` if the budget cannot
    be met within ``max_epochs``.
    """
    n_tokens = (
        F.regexp_count(null_to_empty("text"), F.lit(WORD))
        if token_count is None
        else token_count
    )
    packed = pack_columns(
        documents,
        source=F.col("source"),
        n_tokens=F.greatest(n_tokens.cast("long"), F.lit(0)),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    doc_sizes = stored(packed.select("source", "draw", "n_tokens"))
    totals = doc_sizes.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))
    weights = compute_source_weights(totals, budget, target_entropy, max_epochs)
    quota = F.col("quota")
    source_tokens = F.col("tokens")
    plan = weights.select(
        "source",
        "weight",
        (quota / source_tokens).alias("epochs"),
        F.expr("quota div tokens").cast("int").alias("whole_epochs"),
        (quota % source_tokens).alias("rest"),
        F.ceil(source_tokens / block_tokens).alias("blocks"),
    )
    cutoffs = _find_last_epoch_cutoffs(_assign_blocks(doc_sizes, plan), seed)
    plan = stored(lookup_join(plan, cutoffs, "source", match_nulls=True))

    sort_key = F.struct(_block_rank("whole_epochs", seed).alias("rank"), "draw")
    n_copies = F.col("whole_epochs") + F.when(sort_key <= F.col("stop"), 1).otherwise(0)
    last_epoch_scale = (F.col("epochs") - F.col("whole_epochs")) / _rank_to_fraction(
        F.col("stop.rank")
    )
    scale = F.when(F.col("epoch") == F.col("whole_epochs"), last_epoch_scale).otherwise(
        1.0
    )
    epoch_progress = scale * _rank_to_fraction(_block_rank("epoch", seed))
    mixed = (
        _assign_blocks(packed, plan)
        .withColumn("epoch", F.explode(index_range(n_copies)))
        .withColumn("position", (F.col("epoch") + epoch_progress) / F.col("epochs"))
    )
    return unpack_columns(mixed, "n_tokens", "weight", "epoch", "block", "position")


def compute_source_weights(
    totals: DataFrame,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
) -> DataFrame:
    """Return the sources with positive ``tokens``, adding ``exponent``, ``weight`` and ``quota``.

    See :func:`mix_sources` for the arguments. Sources are never collected to the driver, so there
    can be any number of them.
    """
    totals = stored(totals.filter(F.col("tokens") > 0))
    n_sources, corpus_tokens = totals.agg(F.count("*"), F.sum("tokens")).first()
    if not n_sources:
        return totals.withColumns(
            {"exponent": F.lit(1.0), "weight": F.lit(0.0), "quota": F.lit(0)}
        )
    budget = corpus_tokens if budget is None else budget
    if not 0 <= budget <= max_epochs * corpus_tokens:
        raise ValueError(
            f"{max_epochs} passes over {corpus_tokens} tokens cannot supply {budget}."
        )
    best_mix = _evaluate_exponents(totals, [1.0])[1.0]
    if target_entropy is None:
        target_entropy = best_mix.entropy + DEFAULT_FLATTENING * (
            math.log2(n_sources) - best_mix.entropy
        )

    # Binary search: entropy and repetition both increase as the exponent decreases. A single Spark
    # job evaluates every midpoint that the next few bisections could need.
    low, high = 0.0, 1.0
    n_intervals = 2**_BISECTIONS_PER_PASS
    for _ in range(_SEARCH_PASSES):
        mixes = _evaluate_exponents(
            totals,
            [low + (high - low) * i / n_intervals for i in range(1, n_intervals)],
        )
        for _ in range(_BISECTIONS_PER_PASS):
            mix = mixes[(low + high) / 2]
            if mix.entropy > target_entropy or budget * mix.most_per_token > max_epochs:
                low = mix.exponent
            else:
                high, best_mix = mix.exponent, mix
    weight = F.pow("tokens", F.lit(high)) / best_mix.mass
    quota = F.round(weight * budget).cast("long")
    return totals.withColumns(
        {"exponent": F.lit(high), "weight": weight, "quota": quota}
    )


def _evaluate_exponents(
    totals: DataFrame, exponents: Sequence[float]
) -> dict[float, Row]:
    """Return the raw weight sum, entropy and maximum weight per token for each exponent."""
    raw_weight = F.pow("tokens", "exponent")
    weight_sum = F.sum(raw_weight)
    mixes = (
        totals.withColumn("exponent", F.explode(F.lit(list(exponents))))
        .groupBy("exponent")
        .agg(
            weight_sum.alias("mass"),
            (
                F.log2(weight_sum) - F.sum(raw_weight * F.log2(raw_weight)) / weight_sum
            ).alias("entropy"),
            (F.max(raw_weight / F.col("tokens")) / weight_sum).alias("most_per_token"),
        )
    )
    return {mix.exponent: mix for mix in mixes.collect()}


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = lookup_join(df, plan, "source", "inner", match_nulls=True)
    return joined.withColumn("block", F.pmod("draw", "blocks"))


def _block_rank(epoch_col: str, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks for an epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch_col, "block")


def _rank_to_fraction(rank: Column) -> Column:
    """Map a 64-bit rank to the interval (0, 1]."""
    return (F.shiftright(rank, 12) + 2**51 + 1) / 2**52


def _find_last_epoch_cutoffs(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return the ``(rank, draw)`` cutoff for each source whose last epoch is partial.

    If no document in the last block fits, ``draw`` is null and sorts before all other values.
    """
    doc_sizes = doc_sizes.withColumn("rank", _block_rank("whole_epochs", seed))
    n_tokens = F.col("n_tokens")
    blocks = stored(
        doc_sizes.groupBy("source", "rest", "rank").agg(
            F.sum(n_tokens).alias("n_tokens")
        )
    )
    running_totals = stored(
        with_running_totals(blocks, ["source", "rank"], {"end": n_tokens})
    )
    block_start = F.col("end") - n_tokens
    source_offsets = running_totals.groupBy("source").agg(
        F.min(block_start).alias("origin")
    )
    last_blocks = stored(
        lookup_join(running_totals, source_offsets, "source", match_nulls=True)
        .withColumn("room", F.col("rest") - (block_start - F.col("origin")))
        .filter((F.col("room") > 0) & (F.col("room") <= n_tokens))
        .select("source", "rank", "room")
    )
    running_tokens = F.sum(n_tokens).over(Window.partitionBy("source").orderBy("draw"))
    return (
        lookup_join(
            doc_sizes, last_blocks, ["source", "rank"], "inner", match_nulls=True
        )
        .groupBy("source", "rank", "room", "draw")
        .agg(F.sum(n_tokens).alias("n_tokens"))
        .filter(n_tokens > 0)
        .withColumn(
            "draw",
            F.when(running_tokens - n_tokens / 2 <= F.col("room"), F.col("draw")),
        )
        .groupBy("source")
        .agg(F.max(F.struct("rank", "draw")).alias("stop"))
    )
