"""Tests for the generic operators against brute-force results, including on skewed data."""

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.operators import ranking, sizes
from ordermill.operators.columns import with_column_evaluated_once
from ordermill.operators.components import connected_components
from ordermill.operators.joins import filter_to_key_range, lookup_join
from ordermill.operators.keyed import get_latest_per_key
from ordermill.operators.ordering import (
    with_range_partition_id,
    with_adjacent_row,
    with_running_totals,
)
from ordermill.operators.profiling import count_rows_per_day
from ordermill.operators.sessions import build_partial_sessions, merge_sessions
from ordermill.operators.skew import (
    split_hot_keys,
    deterministic_row_id,
    deduplicate_hot_key_rows,
)
from ordermill.session import materialize, create_small_df
from tests.support.compare import sort_rows, collect_sorted_rows
from tests.support.plans import largest_task_share, physical_plan

integer_lists_with_ties = st.lists(
    st.integers(-3, 3) | st.integers(-(10**15), 10**15), min_size=1, max_size=40
)
few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def make_skewed_df(spark, hot_key=7):
    """Build 3,000 rows over 100 keys, with a third of the rows assigned to ``hot_key``."""
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 100)
    return spark.range(3000, numPartitions=10).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot_key", [8, 99, None], ids=["known", "unknown", "null"])
def test_salted_lookup_join_matches_standard_join(large_scale, how, hot_key):
    skewed_df = make_skewed_df(large_scale, hot_key)
    lookup_df = large_scale.range(0, 90, 2).selectExpr("int(id) AS key", "-id AS value")
    assert collect_sorted_rows(
        lookup_join(skewed_df, lookup_df, "key", how)
    ) == collect_sorted_rows(
        skewed_df.join(lookup_df, skewed_df["key"] == lookup_df["key"], how).drop(
            lookup_df["key"]
        )
    )


@pytest.mark.parametrize("hot_key", [8, None])
def test_lookup_join_distributes_hot_key_across_tasks(large_scale, hot_key):
    skewed_df = make_skewed_df(large_scale, hot_key)
    lookup_df = large_scale.range(100).selectExpr("id AS key", "-id")
    assert largest_task_share(skewed_df.join(lookup_df, "key", "left")) > 0.4
    assert largest_task_share(lookup_join(skewed_df, lookup_df, "key")) < 0.3


def test_lookup_join_distributes_duplicates_from_single_partition(large_scale):
    duplicates_df = large_scale.range(3000, numPartitions=1).select(
        F.least("id", F.lit(1)).alias("key")
    )
    lookup_df = large_scale.range(100).selectExpr("id AS key", "-id")
    assert (
        largest_task_share(lookup_join(materialize(duplicates_df), lookup_df, "key"))
        < 0.3
    )


def test_row_position_is_not_used_as_salt_after_shuffle(spark):
    materialized_df = materialize(spark.range(9))
    assert "monotonically_increasing_id" in str(
        deterministic_row_id(materialized_df.filter("id > 1"))
    )
    assert (
        "partition_id" in str(deterministic_row_id(materialized_df.distinct())).lower()
    )


def test_lookup_join_supports_null_safe_matching(large_scale):
    lookup_df = create_small_df(
        large_scale, [(None, "found")], "key bigint, value string"
    )
    matched_df = lookup_join(
        make_skewed_df(large_scale, None), lookup_df, "key", "inner", match_nulls=True
    )
    assert matched_df.count() == 1000


def test_key_range_filter_retains_all_potential_matches(spark):
    df = create_small_df(spark, zip([None, 1, 2, 5, 10, 11]), "key bigint")
    keys_df = create_small_df(spark, zip([10, None, 2]), "key bigint")
    assert collect_sorted_rows(filter_to_key_range(df, keys_df, "key")) == [
        (None,),
        (2,),
        (5,),
        (10,),
    ]


def test_hot_key_rows_are_split_and_deduplicated(large_scale):
    keys_df = make_skewed_df(large_scale, hot_key=500).select("key")
    non_hot_df, hot_df = split_hot_keys(keys_df, "key")
    assert (non_hot_df.count(), hot_df.count()) == (2000, 1000)
    assert deduplicate_hot_key_rows(keys_df, "key").count() == 2001
    assert split_hot_keys(large_scale.range(1000), "id")[1] is None


def test_lookup_table_is_broadcast_only_when_small(large_scale):
    def get_join_plan(row_count):
        lookup_df = sizes.broadcast_if_small(large_scale.range(row_count))
        return physical_plan(large_scale.range(10**9).join(lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan(25)
    assert "BroadcastHashJoin" not in get_join_plan(10**6)


def test_only_small_inputs_are_repartitioned_for_parallelism(spark):
    assert "Exchange" in physical_plan(
        sizes.repartition_for_parallelism(spark.range(1000), "id")
    )
    assert "Exchange" not in physical_plan(
        sizes.repartition_for_parallelism(spark.range(10**12), "id")
    )


def test_expensive_column_is_not_reevaluated_in_filter(spark):
    hashed_df = with_column_evaluated_once(
        spark.range(9), "hash", F.md5(F.col("id").cast("string"))
    )
    filtered_df = hashed_df.filter(F.col("hash").between("4", "d"))
    assert physical_plan(filtered_df).count("md5(") == 1


def test_latest_per_key_preserves_null_values_and_sorts_nulls_first(spark):
    rows = [(1, None, 9, "a"), (1, 5, 1, "b"), (1, 5, 2, None), (None, None, 1, "c")]
    df = create_small_df(spark, rows, "key int, day int, number int, value string")
    assert collect_sorted_rows(get_latest_per_key(df, "key", ["day", "number"])) == [
        rows[3],
        rows[2],
    ]


def test_running_totals_accumulate_across_partitions(large_scale):
    skewed_df = make_skewed_df(large_scale)
    totals_df = with_running_totals(
        skewed_df, [F.desc("key"), "id"], {"sum": F.col("key")}
    )
    sorted_rows = sorted(skewed_df.collect(), key=lambda row: (-row["key"], row["id"]))
    totals = list(accumulate(row["key"] for row in sorted_rows))
    assert collect_sorted_rows(totals_df) == sort_rows(
        (*row, total, totals[-1]) for row, total in zip(sorted_rows, totals)
    )
    assert largest_task_share(totals_df) < 0.3


@pytest.mark.parametrize("following", [False, True])
def test_adjacent_rows_are_found_across_partitions_including_empty_ones(
    large_scale, following
):
    input_df = large_scale.range(1000).withColumn(
        "key", (F.col("id") >= 50).cast("int")
    )
    is_outside_gap = ~F.col("id").between(150, 700)

    def collect_adjacent_ids(df):
        adjacent_df = with_adjacent_row(
            df.filter(is_outside_gap), "key", ["id"], "other", ["id"], following
        )
        return collect_sorted_rows(adjacent_df, "id", "other.id")

    assert collect_adjacent_ids(
        with_range_partition_id(input_df, ["key", "id"])
    ) == collect_adjacent_ids(input_df)


@few_examples
@given(values=integer_lists_with_ties)
@example(values=[1, 2, 2, 9])
def test_percent_rank_is_fraction_of_smaller_values(large_scale, values):
    df = create_small_df(large_scale, zip(values), "value bigint")
    denominator = max(len(values) - 1, 1)
    expected = [
        (value, sum(other < value for other in values) / denominator)
        for value in values
    ]
    assert collect_sorted_rows(
        ranking.with_percent_ranks(df, {"rank": F.col("value")})
    ) == sorted(expected)


@few_examples
@given(groups=st.lists(integer_lists_with_ties, min_size=8, max_size=20))
@example(groups=[list(range(10**9, 10**9 + 500)), [-(10**15), 10**15]])
def test_single_pass_and_two_pass_medians_are_exact(spark, large_scale, groups):
    rows = [
        (group or None, value)
        for group, values in enumerate(groups)
        for value in values
    ]
    expected = [
        (group or None, statistics.median(values))
        for group, values in enumerate(groups)
    ]
    for session in (spark, large_scale):
        df = create_small_df(
            session, [*rows, (1, None), (99, None)], "key int, value bigint"
        )
        assert (
            collect_sorted_rows(
                ranking.compute_exact_medians(df, ["key"], "value", "median")
            )
            == expected
        )


def test_day_percentiles_are_discrete(spark):
    rows = [("a", days) for days in (-2, 1, 1, 4, 5, 6, 7, 8, 9, 30, None)] + [
        (None, None)
    ]
    df = create_small_df(spark, rows, "key string, days int")
    percentiles_df = ranking.compute_day_percentiles(
        df, ["key"], "days", {"p50": 50, "p90": 90, "p91": 91}
    )
    assert collect_sorted_rows(percentiles_df) == [
        (None, None, None, None),
        ("a", 5, 9, 30),
    ]


def test_daily_row_counts_fill_missing_days_with_zero(spark):
    dates_df = create_small_df(
        spark, zip([date(2024, 2, 28)] * 2 + [date(2024, 3, 1)]), "time date"
    )
    assert [
        count for _, count in collect_sorted_rows(count_rows_per_day(dates_df, "time"))
    ] == [2, 0, 1]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 1000)
    groups = [
        nodes[:600],
        nodes[600:990],
        *[nodes[i : i + 2] for i in range(990, 1000, 2)],
    ]
    chain, (hub, *spokes), *pairs = groups
    edges = [*pairwise(chain), *[(spoke, hub) for spoke in spokes], *pairs, *pairs]
    components_df = connected_components(
        create_small_df(spark, edges, "left bigint, right bigint")
    )
    by_component = groupby(
        collect_sorted_rows(components_df, "component", "node"), key=lambda row: row[0]
    )
    members = [[node for _, node in rows] for _, rows in by_component]
    assert sorted(members) == sorted(map(sorted, groups))


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    start = datetime(2025, 6, 1, 0, 20)
    gap = timedelta(minutes=30)
    after_gap = start + 3 * gap + timedelta(microseconds=1)
    event_rows = [
        (1, start),
        (1, start),
        (1, start + gap),
        (1, start + 2 * gap),
        (1, after_gap),
    ]
    events_df = create_small_df(
        spark, [*event_rows, (2, start)], "key int, time timestamp_ntz"
    )
    assert collect_sorted_rows(
        merge_sessions(
            build_partial_sessions(events_df, "key", "time", gap), "key", gap
        )
    ) == [
        (1, start, start + 2 * gap, 4),
        (1, after_gap, after_gap, 1),
        (2, start, start, 1),
    ]
