"""Tests for staging models and marts: hand-calculated results, storage and publishing."""

import random
from datetime import date
from decimal import Decimal

from ordermill.models import enrichment, marts, queries, rfm
from ordermill.models.build import MartBuild, build_marts, read_marts
from ordermill.models.catalog import MARTS, ORDER_MART
from ordermill.models.staging import STAGING_MODELS, publish_staging
from ordermill.plain_sql import load_sql
from ordermill.session import create_small_df
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import connect_duckdb, collect_sorted_rows
from tests.support.rows import amount

CUSTOMER_METRICS_SCHEMA = (
    "last_order_date date, total_orders bigint, lifetime_revenue decimal(18,2)"
)
SCORE_INPUT_COLUMNS = {
    "recency_score": "last_order_date",
    "frequency_score": "total_orders",
    "monetary_score": "lifetime_revenue",
}


def test_line_amounts_are_rounded_once_half_away_from_zero(landing):
    lines = [
        rows.line(1, "0.05", "0.10", "0.10"),
        rows.line(2, "-0.05", "0.10"),
        rows.line(3, 100, "0.10", None),
    ]
    staged_df = landing.add(schemas.LINEITEMS, lines).staging().lineitems
    assert collect_sorted_rows(
        staged_df, "order_id", "net_amount", "net_amount_with_tax"
    ) == [
        (1, amount("0.05"), amount("0.05")),
        (2, amount("-0.05"), amount("-0.05")),
        (3, 90, None),
    ]


def test_line_totals_match_staged_amounts_at_any_magnitude(landing):
    rng = random.Random(0)

    def random_amount():
        limit = 10 ** rng.choice([1, 2, 3, 6, 12]) - 1
        return Decimal(rng.choice([limit, 50, rng.randint(-limit, limit)])) / 100

    lines = [
        rows.line(key, random_amount(), random_amount(), random_amount())
        for key in range(5000)
    ]
    staged_df = landing.add(schemas.LINEITEMS, lines).staging().lineitems
    amount_columns = ("net_amount", "net_amount_with_tax")
    totals = collect_sorted_rows(
        enrichment.summarize_lines(staged_df),
        "order_id",
        *[f"total_{name}" for name in amount_columns],
    )
    assert totals == collect_sorted_rows(staged_df, "order_id", *amount_columns)


def test_orders_without_lines_or_customer_are_retained_and_lower_return_rate(clean):
    clean.add(
        schemas.ORDERS,
        [rows.order(3, by=9), rows.order(4, by=9), rows.order(5, by=None)],
    )
    staging = clean.add(schemas.LINEITEMS, [rows.line(3, l_returnflag="R")]).staging()
    orders = enrichment.build_enriched_orders(staging).filter("order_id > 2")
    assert collect_sorted_rows(
        orders, "order_id", "region_name", "line_item_count", "return_rate"
    ) == [
        (3, None, 1, 1),
        (4, None, None, 0),
        (5, None, None, 0),
    ]
    customers = marts.build_customer_mart(
        enrichment.build_order_facts(staging), staging
    )
    assert collect_sorted_rows(customers, "customer_id", "avg_return_rate") == [
        (1, 0),
        (2, 0),
        (9, 0.5),
    ]


def test_duplicate_order_is_summed_twice_but_counted_once(clean):
    clean.add(schemas.ORDERS, [rows.order(1)])
    staging = clean.add(schemas.LINEITEMS, [rows.line(1, l_returnflag="R")]).staging()
    revenue_df = marts.build_revenue_mart(
        enrichment.build_order_facts(staging), staging
    )
    metric_columns = (
        "order_count",
        "gross_revenue",
        "total_line_items",
        "overall_return_rate",
    )
    assert collect_sorted_rows(revenue_df, *metric_columns) == [
        (2, 450, 5, amount("0.4"))
    ]


def test_zero_quantity_line_has_discount_equal_to_retail_price(clean):
    lines = [
        rows.line(3, l_quantity=amount(0)),
        rows.line(4, l_partkey=99, l_quantity=amount(3)),
    ]
    enriched_df = enrichment.build_enriched_lineitems(
        clean.add(schemas.LINEITEMS, lines).staging()
    )
    prices = collect_sorted_rows(
        enriched_df, "order_id", "actual_unit_price", "discount_vs_retail"
    )
    assert prices == [
        (1, 100, -90),
        (2, 250, -240),
        (3, 0, 10),
        (4, amount("33.33"), None),
    ]


def test_rfm_quintile_boundaries_and_null_ordering(spark):
    non_null_rows = [(date(2025, 1, 1 + i), i, amount(i)) for i in range(5)]
    scored_df = rfm.with_scores(
        create_small_df(
            spark, [*non_null_rows, (None, 5, None)], CUSTOMER_METRICS_SCHEMA
        )
    )
    assert collect_sorted_rows(scored_df, "total_orders", *SCORE_INPUT_COLUMNS) == [
        (0, 1, 1, 1),
        (1, 2, 1, 1),
        (2, 3, 2, 2),
        (3, 4, 3, 3),
        (4, 5, 4, 4),
        (5, 1, 5, 5),
    ]


def test_single_customer_gets_lowest_rfm_score(spark):
    scored_df = rfm.with_scores(
        create_small_df(
            spark, [(date(2025, 1, 1), 9, amount(9))], CUSTOMER_METRICS_SCHEMA
        )
    )
    assert collect_sorted_rows(scored_df, "rfm_score", "rfm_segment") == [(3, "Lost")]


def test_approximate_rfm_scores_are_within_rank_tolerance(spark, samples, awkward):
    def rank_to_score(rank):
        return 1 + sum(rank > threshold for threshold in (0.2, 0.4, 0.6, 0.8))

    for folder in (str(samples / "sf0.1"), awkward.folder):
        exact_ranks = (
            connect_duckdb(folder).sql(load_sql("customer_percent_ranks")).df()
        )
        ranks_by_customer = exact_ranks.set_index("customer_id").to_dict("index")
        scored_rows = queries.approx_rfm_scores(spark, folder).collect()
        tolerance = 0.001 + 2 / len(ranks_by_customer)
        assert len(scored_rows) == len(ranks_by_customer)
        for score_column, metric in SCORE_INPUT_COLUMNS.items():
            assert len(
                {(row[metric], row[score_column]) for row in scored_rows}
            ) == len({row[metric] for row in scored_rows})
            for customer in scored_rows:
                rank = ranks_by_customer[customer["customer_id"]][
                    score_column.replace("score", "rank")
                ]
                assert (
                    rank_to_score(rank - tolerance)
                    <= customer[score_column]
                    <= rank_to_score(rank + tolerance)
                )


def test_staging_views_have_column_comments_and_reflect_new_rows(
    spark, clean, warehouse
):
    publish_staging(clean.sources(), warehouse)
    clean.add(schemas.ORDERS, [rows.order(3)])
    assert warehouse.view("staging.stg_orders").count() == 3
    for model in STAGING_MODELS.values():
        assert all(
            field.metadata["comment"] for field in warehouse.view(model.view).schema
        )


def test_staging_profile_counts_nulls_per_column(spark, awkward):
    expected = []
    for model in STAGING_MODELS:
        relation = connect_duckdb(awkward.folder).sql(load_sql(model))
        columns = zip(relation.columns, zip(*relation.fetchall()))
        expected += [
            (model, name, len(values), values.count(None)) for name, values in columns
        ]
    assert collect_sorted_rows(
        queries.staging_layer_build(spark, awkward.folder)
    ) == sorted(expected)
    assert len(expected) == 60


def test_data_dictionary_describes_every_mart_column(spark, clean, warehouse):
    dictionary_rows = queries.data_dictionary(
        spark, clean.folder, warehouse.root
    ).collect()
    assert {
        (row["model"], row["grain"], row["column_name"], row["description"])
        for row in dictionary_rows
    } == {
        (mart.name, mart.description, *column)
        for mart in MARTS.values()
        for column in mart.columns.items()
    }
    [column] = [
        column
        for column in dictionary_rows
        if column["column_name"] == "first_ship_date"
    ]
    assert (column["position"], column["data_type"], column["null_count"]) == (
        22,
        "date",
        2,
    )


def test_mart_is_replaced_only_on_publish(clean, warehouse):
    def get_row_counts():
        stored_df = read_marts(warehouse, [ORDER_MART.name])[ORDER_MART.name]
        return stored_df.count(), warehouse.view(ORDER_MART.view).count()

    build_marts(clean.staging(), warehouse, [ORDER_MART.name])
    clean.add(schemas.ORDERS, [rows.order(3)])
    build = MartBuild(clean.staging(), warehouse, [ORDER_MART.name])
    build.write()
    assert get_row_counts() == (2, 2)
    build.publish()
    assert get_row_counts() == (3, 3)


def test_rfm_only_build_reads_stored_customer_mart(clean, warehouse):
    build_marts(clean.staging(), warehouse, ["mart_customers"])
    clean.add(schemas.ORDERS, [rows.order(3, by=3)])
    [scored_df] = build_marts(
        clean.staging(), warehouse, ["mart_customers_rfm"], as_of=date(2025, 5, 30)
    ).values()
    assert collect_sorted_rows(scored_df, "customer_id", "days_since_last_order") == [
        (1, 10),
        (2, 10),
    ]


def test_source_catalog_describes_every_declared_column(spark, clean):
    catalog = {
        row[:2]: row[2:]
        for row in queries.source_catalog(spark, clean.folder).collect()
    }
    assert (
        len(
            {(source, entry[-1]) for (source, _), entry in catalog.items() if entry[-1]}
        )
        == 56
    )
    assert catalog["raw_lineitems", "l_partkey"][:-1] == (
        "stg_lineitems",
        "part_id",
        "raw_products",
        2,
    )
    assert catalog["raw_products", "p_retailprice"][:-1] == (
        "stg_parts",
        "retail_price",
        None,
        1,
    )
    assert "HOUSEHOLD" in catalog["raw_customers", "c_mktsegment"][-1]
