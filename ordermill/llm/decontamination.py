"""Detect and remove benchmark contamination in training documents, using built-in functions only.

Texts are tokenized into words of letters and digits, with ASCII letters lowercased. Each benchmark
item is split into n-grams of ``ngram_size`` words; a shorter item forms a single n-gram. Documents
are broadcast-joined to the n-grams by hash, and each hit is verified against the n-gram text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import pack_columns, stored, unpack_columns
from ordermill.llm.text import ascii_lower, digest, let, matches, index_range
from ordermill.operators.columns import with_column_evaluated_once

NGRAM_SIZE = 13
MAX_BROADCAST_BYTES = 256 << 20
# ASCII letters, digits and all non-ASCII characters. Java tries the ranges from left to right.
WORD = r"[a-z\x80-\x{10FFFF}0-9A-Z]+"
_BYTES_PER_ENTRY = 96


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Measure each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (of id and text), ``n_words``, ``hit_words`` (0-based
    positions of the words in matching n-grams), ``n_hit``, ``item_ids`` (as sorted strings) and
    ``contaminated``: true if there are hits and they cover at least ``threshold_percent`` of the
    words.

    Rows are deduplicated by id and text, and a null id is a valid key. A null text has no words.
    Items without words produce no n-grams; items with a null id match but are not listed. If the
    n-grams exceed ``max_broadcast_bytes``, a shuffle join is used instead, with the same result.
    """
    ngrams = stored(_build_benchmark_ngrams(benchmark, ngram_size))
    entry_bytes = (
        F.octet_length(F.concat_ws(",", "window", "item_ids")) + _BYTES_PER_ENTRY
    )
    total_bytes, lengths = ngrams.agg(
        F.sum(entry_bytes), F.collect_set("length")
    ).first()

    texts = documents.select("doc_id", _fingerprint().alias("fingerprint"), "text")
    words = with_column_evaluated_once(texts, "words", _extract_words("text")).select(
        "doc_id",
        "fingerprint",
        "words",
        F.posexplode_outer("words").alias("place", "first_word"),
    )
    if (total_bytes or 0) <= max_broadcast_bytes:
        # At each word, only try the lengths of the benchmark n-grams that start with it.
        lengths_by_word = ngrams.groupBy("first_word").agg(
            F.collect_set("length").alias("lengths")
        )
        words = words.join(F.broadcast(lengths_by_word), "first_word", "left")
        ngrams = F.broadcast(ngrams)
    else:
        words = words.withColumn("lengths", F.lit(lengths))

    candidates = words.withColumn("length", F.explode_outer("lengths")).select(
        "doc_id",
        "fingerprint",
        F.size("words").cast("long").alias("n_words"),
        "place",
        F.array_join(F.slice("words", F.col("place") + 1, "length"), " ").alias(
            "passage"
        ),
    )
    join_condition = (F.xxhash64("passage") == F.col("hash")) & _text_equals(
        "passage", "window"
    )
    is_hit = F.col("hash").isNotNull()
    hit_positions = F.when(
        is_hit, F.sequence("place", F.col("place") + F.col("length") - 1)
    )
    n_hit = F.size("hit_words").cast("long")
    return (
        candidates.join(ngrams, join_condition, "left")
        # Keep the first word's row so documents without hits are reported without a second scan.
        .filter(is_hit | (F.coalesce("place", F.lit(0)) == 0))
        .groupBy("doc_id", "fingerprint", "n_words")
        .agg(
            _collect_array_union(hit_positions).alias("hit_words"),
            _collect_array_union(F.col("item_ids")).alias("item_ids"),
        )
        .withColumn("n_hit", n_hit)
        .withColumn(
            "contaminated",
            (n_hit > 0) & (100 * n_hit >= threshold_percent * F.col("n_words")),
        )
    )


def drop_contaminated(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Drop the documents flagged in a :func:`measure_contamination` report; others are unchanged.

    The flagged fingerprints are materialized first, so Spark knows their size and shuffles the
    texts only if the fingerprints are too large to broadcast.
    """
    contaminated = stored(report.filter("contaminated").select("fingerprint"))
    packed_df = pack_columns(documents, fingerprint=_fingerprint())
    return unpack_columns(packed_df.join(contaminated, "fingerprint", "left_anti"))


def remove_hit_spans(documents: DataFrame, report: DataFrame) -> DataFrame:
    """Remove each span of words that ``report`` marks as hit from ``text``, keeping all rows.

    The text around a span is preserved. Texts without hits, including nulls, are unchanged.
    """
    hits = stored(report.filter(F.col("n_hit") > 0).select("fingerprint", "hit_words"))
    packed_df = pack_columns(documents, fingerprint=_fingerprint(), text=F.col("text"))
    tokenized = F.struct(
        matches("text", WORD).alias("words"), F.split("text", WORD).alias("gaps")
    )
    cleaned_text = let(
        tokenized,
        lambda tokens: _remove_hit_words(
            tokens["words"], tokens["gaps"], F.col("hit_words")
        ),
    )
    text = F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(cleaned_text)
    return unpack_columns(
        packed_df.join(hits, "fingerprint", "left").withColumn("text", text), "text"
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return distinct n-grams: ``window``, ``hash``, ``first_word``, ``length``, ``item_ids``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _extract_words("text").alias("words")
    )
    length = F.least(F.size("words"), F.lit(ngram_size))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("place", F.explode(index_range(F.size("words") - length + 1)))
        .groupBy(
            F.array_join(F.slice("words", F.col("place") + 1, ngram_size), " ").alias(
                "window"
            ),
            F.get("words", "place").alias("first_word"),
            length.alias("length"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("window"))
    )


def _extract_words(text: str) -> Column:
    return matches(ascii_lower(text), WORD)


def _fingerprint() -> Column:
    return digest(
        F.concat_ws(" ", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")), "text")
    )


def _text_equals(left: str, right: str) -> Column:
    """Test string equality without Spark adding it to the join key, which stays a single number."""
    return F.startswith(left, right) & F.startswith(right, left)


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _remove_hit_words(words: Column, gaps: Column, hit_positions: Column) -> Column:
    """Rebuild the text from gaps (even positions) and words (odd positions), omitting hit spans."""
    inner_gaps = F.array_intersect(
        hit_positions, F.transform(hit_positions, lambda i: i + 1)
    )
    dropped_positions = F.concat(
        F.transform(hit_positions, lambda i: 2 * i + 1),
        F.transform(inner_gaps, lambda i: 2 * i),
    )
    retained_positions = F.array_except(
        index_range(2 * F.size(words) + 1), dropped_positions
    )

    def get_segment(position: Column) -> Column:
        return F.get(
            F.when(position % 2 == 0, gaps).otherwise(words), F.shiftright(position, 1)
        )

    return F.array_join(F.transform(retained_positions, get_segment), "")
