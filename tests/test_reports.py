"""Tests for reports with no exact SQL equivalent: approximate counts and masked exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermill.plain_sql import load_sql
from ordermill.reports import exports, queries
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import connect_duckdb, collect_sorted_rows

ACTIVE_CUSTOMERS_SQL = f"""
    SELECT grain, date_trunc(grain, o_orderdate)::DATE, region_name,
           count(*), count(DISTINCT o_custkey)
    FROM raw_orders LEFT JOIN ({load_sql("accounts")}) ON o_custkey = customer_id,
         unnest(['month', 'quarter', 'year']) AS grains (grain)
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
"""
UNMASKED_EXPORT_SQL = """
    SELECT c_custkey, r_regionkey, c_mktsegment, count(o_orderkey), sum(o_totalprice),
           c_name, c_phone
    FROM raw_customers
    JOIN raw_nations ON c_nationkey = n_nationkey
    JOIN raw_regions ON n_regionkey = r_regionkey
    LEFT JOIN raw_orders ON o_custkey = c_custkey
    GROUP BY ALL
    ORDER BY c_custkey
"""
SECRET = "made up for the test"


def test_active_customers_are_estimated_within_two_percent(spark, samples, awkward):
    for data_dir in (str(samples / "sf0.1"), awkward.folder):
        exact_counts = {
            row[:4]: row[4]
            for row in connect_duckdb(data_dir).sql(ACTIVE_CUSTOMERS_SQL).fetchall()
        }
        estimates = queries.approx_active_customers(spark, data_dir).collect()
        assert {row[:4]: row[4] for row in estimates} == pytest.approx(
            exact_counts, rel=0.02
        )


def test_masking_is_one_to_one_and_preserves_nulls(spark, awkward):
    export_df = queries.masked_customer_export(spark, awkward.folder, secret=SECRET)
    unmasked_rows = connect_duckdb(awkward.folder).sql(UNMASKED_EXPORT_SQL).fetchall()
    assert collect_sorted_rows(export_df.drop("name_mask", "phone_mask")) == [
        row[:5] for row in unmasked_rows
    ]
    for column_index, column in enumerate(["name_mask", "phone_mask"], start=5):
        masks = [
            mask for _, mask in collect_sorted_rows(export_df, "customer_id", column)
        ]
        values = [row[column_index] for row in unmasked_rows]
        assert len(set(masks)) == len(set(values)) == len(set(zip(masks, values)))
        assert [mask is None for mask in masks] == [value is None for value in values]
        assert set(masks) & set(values) <= {None}


def test_export_has_one_partition_and_view_per_region(awkward, warehouse):
    export_df = exports.publish_masked_customers(awkward.staging(), warehouse, SECRET)
    files = list(
        Path(warehouse.path(exports.EXPORT_TABLE).removeprefix("file:")).rglob(
            "*.parquet"
        )
    )
    region_by_customer = dict(
        collect_sorted_rows(export_df, "customer_id", "region_id")
    )
    assert files
    for file in files:
        arrow_table = pq.ParquetFile(file).read()
        assert {*arrow_table.column_names, "region_id"} == set(exports.EXPORT_COLUMNS)
        [region] = {
            region_by_customer[customer_id]
            for customer_id in arrow_table["customer_id"].to_pylist()
        }
        assert file.parent.name == f"region_id={region}"
    for region in (-3, 0, 1, 2):
        view_df = warehouse.view(exports.region_view_name(region))
        assert collect_sorted_rows(view_df) == collect_sorted_rows(
            export_df.filter(f"region_id = {region}")
        )


def test_export_to_warehouse_requires_secret(spark, awkward, warehouse):
    with pytest.raises(ValueError, match="secret"):
        queries.masked_customer_export(spark, awkward.folder, warehouse.root)


def test_masks_without_secret_are_deterministic_and_dataset_dependent(spark, clean):
    def collect_name_masks():
        return collect_sorted_rows(
            queries.masked_customer_export(spark, clean.folder), "name_mask"
        )

    initial_masks = collect_name_masks()
    assert collect_name_masks() == initial_masks
    clean.add(schemas.CUSTOMERS, [rows.customer(3, c_nationkey=None)])
    assert not set(collect_name_masks()) & set(initial_masks)
