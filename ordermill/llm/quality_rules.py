"""Interpretable quality rules, learned from labels and applied with built-in Spark functions.

Sequential covering (Fürnkranz and Widmer's IREP, 1994) grows a conjunction of thresholds on two
thirds of the labelled statistics, prunes it on the rest, removes the rows that it covers, and
repeats. The resulting decision list becomes a single ``CASE WHEN`` in the scan, with no shuffle.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.frames import pack_columns, unpack_columns
from ordermill.llm.learning import sample_labelled_documents
from ordermill.llm.text import WORD, let, matches, null_to_empty, index_range
from ordermill.operators.columns import with_column_evaluated_once

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_NGRAM_SIZE = 3
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIO_COLUMNS = (
    "mean_word_length",
    "symbols_per_word",
    "duplicate_line_share",
    "repeated_word_share",
    "distinct_word_share",
    "capital_share",
    "punctuation_share",
)


@dataclass(frozen=True)
class Condition:
    """A threshold comparison (``>`` or ``<=``) on one of the ``RATIO_COLUMNS``."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, values):
        """Evaluate the condition on a Spark column or a NumPy array."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.ratio} {'>' if self.above else '<='} {self.threshold:.4g}"


# A rule rejects a document if all of its conditions hold.
Rule = tuple[Condition, ...]


def learn_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    min_support: int = 2,
) -> list[Rule]:
    """Learn an ordered list of rejection rules from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Rules are fitted on the statistics of at most ``max_rows`` labelled documents, excluding those
    that already fail the fixed rules. Learning stops at the first rule that does not reject at
    least ``min_support`` more bad documents than good ones. Without labels, no rules are returned.
    """
    sample = with_statistics(sample_labelled_documents(documents, labels, max_rows))
    rows = sorted(
        sample.select("draw", "base_failed", "quality", *RATIO_COLUMNS).collect()
    )
    data = np.array([row[2:] for row in rows if not row.base_failed]).reshape(
        -1, 1 + len(RATIO_COLUMNS)
    )
    is_bad, ratios = data[:, 0] < 0.5, data[:, 1:]

    rules = []
    while is_bad.any():
        # Stratified split: hold out every third row of each class for pruning.
        holdout = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 0
        rule = _prune_rule(
            _grow_rule(ratios[~holdout], is_bad[~holdout]),
            ratios[holdout],
            is_bad[holdout],
        )
        covered = _compute_coverage_mask(rule, ratios)
        if (
            not rule
            or (covered & is_bad).sum() - (covered & ~is_bad).sum() < min_support
        ):
            break
        rules.append(rule)
        is_bad = is_bad[~covered]
        ratios = ratios[~covered]
    return rules


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``RATIO_COLUMNS`` and ``base_failed``, computed on the full text.

    ``word_chars`` counts the code points in words, ``n_symbols`` those among ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in a repeated trigram. A text fails the fixed rules if it has fewer than ``MIN_WORDS``
    words or more than ``MAX_REPEAT_PERCENT`` percent of them are repeated. A null or empty text
    gets 0 for every statistic and fails.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    df = pack_columns(documents, text=null_to_empty("text"))
    df = with_column_evaluated_once(
        with_column_evaluated_once(df, "words", matches("text")), "lines", lines
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": _count_characters("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    counts_struct = F.struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    df = with_column_evaluated_once(df, "counts", counts_struct).select("*", "counts.*")
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    derived_columns = {
        "mean_word_length": _ratio_or_zero("word_chars", n_words),
        "symbols_per_word": _ratio_or_zero("n_symbols", n_words),
        "duplicate_line_share": _ratio_or_zero("n_dup_lines", F.size("lines")),
        "repeated_word_share": _ratio_or_zero(n_repeated, n_words),
        "distinct_word_share": _ratio_or_zero(
            F.size(F.array_distinct("words")), n_words
        ),
        "capital_share": _ratio_or_zero(_count_characters(r"\p{Lu}"), "word_chars"),
        "punctuation_share": _ratio_or_zero(
            _count_characters(r"\p{Punct}"), "word_chars"
        ),
        "base_failed": (n_words < MIN_WORDS)
        | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words),
    }
    return unpack_columns(
        df.withColumns(derived_columns), *COUNT_COLUMNS, *derived_columns
    )


def apply_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, ``rejected_by`` (the first matching rule, or null) and ``kept``.

    A document is kept unless a fixed or learned rule rejects it. Each row is evaluated on its text
    alone, so duplicate rows and rows with a null id are preserved.
    """
    evaluated = with_statistics(documents).withColumn(
        "rejected_by", first_matching_rule(rules)
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the description of the first matching rule."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        predicate = reduce(
            operator.and_, [cond.holds(F.col(cond.ratio)) for cond in rule]
        )
        case_expr = case_expr.when(predicate, " and ".join(map(str, rule)))
    return case_expr


def _ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _count_characters(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, so this takes O(n log n) time for any text.
    """

    def build_ngram(start: Column) -> Column:
        ngram_text = F.concat_ws(
            " ", *[words[start + i] for i in range(REPEAT_NGRAM_SIZE)]
        )
        return F.struct(ngram_text.alias("wording"), start.alias("start"))

    def filter_repeated(sorted_ngrams: Column) -> Column:
        return F.filter(
            sorted_ngrams,
            lambda ngram, i: (
                ngram["wording"] == F.get(sorted_ngrams, i - 1)["wording"]
            )
            | (ngram["wording"] == F.get(sorted_ngrams, i + 1)["wording"]),
        )

    ngrams = F.transform(
        index_range(F.size(words) - REPEAT_NGRAM_SIZE + 1), build_ngram
    )
    starts = let(F.sort_array(ngrams), filter_repeated)["start"]
    covered = F.transform(
        starts, lambda start: F.sequence(start, start + REPEAT_NGRAM_SIZE - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _compute_coverage_mask(rule: Rule, ratios: np.ndarray) -> np.ndarray:
    covered = np.ones(len(ratios), bool)
    for condition in rule:
        covered &= condition.holds(ratios[:, RATIO_COLUMNS.index(condition.ratio)])
    return covered


def _grow_rule(ratios: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Greedily add conditions while they improve the rule's precision on bad rows."""
    rule = ()
    while condition := _find_best_condition(ratios, is_bad):
        rule += (condition,)
        covered = _compute_coverage_mask((condition,), ratios)
        ratios, is_bad = ratios[covered], is_bad[covered]
    return rule


def _find_best_condition(ratios: np.ndarray, is_bad: np.ndarray) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest margin."""
    best_condition, best_score = None, (1e-9, 0.0)
    for name, column in zip(RATIO_COLUMNS, ratios.T):
        values, codes = np.unique(column, return_inverse=True)
        if len(values) < 2:
            continue
        rows_below = np.cumsum(np.bincount(codes))[:-1]
        bad_below = np.cumsum(np.bincount(codes, is_bad))[:-1]
        margins = np.diff(values) / column.std()
        split_counts = {
            False: (bad_below, rows_below),
            True: (is_bad.sum() - bad_below, len(is_bad) - rows_below),
        }
        for above, (n_bad, n_covered) in split_counts.items():
            gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
            idx = np.lexsort((margins, gains))[-1]
            if (gains[idx], margins[idx]) > best_score:
                best_score = (gains[idx], margins[idx])
                best_condition = Condition(
                    name, above, float(values[idx : idx + 2].mean())
                )
    return best_condition


def _prune_rule(rule: Rule, ratios: np.ndarray, is_bad: np.ndarray) -> Rule:
    """Return the shortest prefix of ``rule`` with the best score on the holdout rows."""

    def score_prefix(prefix: Rule) -> int:
        covered = _compute_coverage_mask(prefix, ratios)
        return (covered & is_bad).sum() - (covered & ~is_bad).sum()

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_prefix,
        default=(),
    )
