"""Tests for the scan and shuffle behavior of query plans on large tables."""

import re
from datetime import date, timedelta
from urllib.parse import quote

import pytest

from ordermill.history.store import OrderHistory
from ordermill.history.versions import to_versions
from ordermill.ingest.pulls import CustomerContacts
from ordermill.models import enrichment, marts, rfm
from ordermill.models.staging import CUSTOMERS, Staging
from ordermill.plans import incremental
from ordermill.plans.certification import CertifiedSources, certify
from ordermill.plans.incremental import IncrementalOrders, IncrementalRevenue
from ordermill.quality import queries as quality
from ordermill.registry import QUERIES
from ordermill.session import materialize
from ordermill.sources import Load, Sources, schemas
from ordermill.storage import Warehouse, run_sizes
from ordermill.streaming import JOBS
from tests.support import rows
from tests.support.compare import assert_matches_sql
from tests.support.landing import to_arrow_table
from tests.support.plans import (
    count_files_read,
    jobs_reading,
    physical_plan,
    count_rows_read,
)
from tests.support.rows import CSV_HEADER, run

STATE_PARTITIONS = 50


@pytest.fixture
def staging(large_scale, awkward) -> Staging:
    return Staging.at(large_scale, awkward.folder)


def get_shuffle_keys(df) -> list[str]:
    """Return the hash partitioning keys of each shuffle, excluding salt columns added for skew."""
    plan = re.sub(r"#\d+L?|, _(other_)?salt", "", physical_plan(df))
    return sorted(re.findall(r"hashpartitioning\((.+), \d+\)", plan))


def get_scanned_columns(df) -> list[set[str]]:
    scans = re.findall(r"ReadSchema: (.+)", physical_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def test_line_items_are_partially_aggregated_before_shuffle(staging):
    summary_df = enrichment.summarize_lines(staging.lineitems)
    assert get_shuffle_keys(summary_df) == ["order_id"]
    assert "partial_count" in physical_plan(summary_df)


def test_customer_mart_shuffles_each_table_and_totals_once(staging):
    mart_df = marts.build_customer_mart(enrichment.build_order_facts(staging), staging)
    assert get_shuffle_keys(mart_df).count("customer_id") == 2
    assert len(get_scanned_columns(mart_df)) == 5
    assert "Window" not in physical_plan(mart_df)


def test_only_nations_and_regions_are_broadcast(staging):
    for df in (
        enrichment.build_enriched_orders(staging),
        enrichment.build_enriched_lineitems(staging),
    ):
        broadcast_keys = re.findall(
            r"\) BroadcastExchange\nInput \[\d\]: \[(\w+)", physical_plan(df)
        )
        assert broadcast_keys == ["nation_id", "region_id"]


def test_rfm_scoring_does_not_sort_or_shuffle_customers(staging):
    plan = physical_plan(
        rfm.with_scores(materialize(marts.aggregate_customer_totals(staging.orders)))
    )
    assert "Exchange" not in plan and "Sort" not in plan


def test_report_prunes_unused_columns(large_scale, awkward):
    assert get_scanned_columns(
        QUERIES["return_rate_trend"](large_scale, awkward.folder)
    ) == [
        {"o_orderkey", "o_orderdate"},
        {"l_orderkey", "l_returnflag"},
    ]


def test_load_prunes_partitions_outside_date_range(landing):
    for day in (1, 2, 3, 4):
        batch = [rows.line(day, loaded_at=run(day))]
        landing.add(schemas.LINEITEMS, batch, partition=f"load_date={run(day).date()}")
    lineitems_df = Staging(Load(landing.sources(), run(2), run(3))).lineitems
    assert [row["order_id"] for row in lineitems_df.collect()] == [2]
    assert count_files_read(lineitems_df) == 2
    assert Staging(Load(landing.sources(), None, None)).lineitems.count() == 4


def test_history_merge_reads_only_pending_extract_partitions(
    landing, warehouse, monkeypatch
):
    def add_and_read_extracts(day):
        extract = to_arrow_table(schemas.ORDER_EXTRACTS, [rows.extract(day, run(day))])
        partition = f"extracted_at={quote(str(run(day)))}"
        landing.add_file(
            schemas.ORDER_EXTRACTS, extract.drop_columns("extracted_at"), partition
        )
        return landing.sources().read(schemas.ORDER_EXTRACTS)

    history = OrderHistory(warehouse)
    history.merge_extracts(add_and_read_extracts(1))
    captured_dfs = []
    monkeypatch.setattr(
        "ordermill.history.store.to_versions",
        lambda observations_df, keys_like: captured_dfs.append(keys_like)
        or to_versions(observations_df),
    )
    extracts_df = add_and_read_extracts(2)
    history.merge_extracts(extracts_df)
    [pending_df] = captured_dfs
    assert run_sizes(extracts_df, "extracted_at") == history.table.progress["extracts"]
    assert [row["valid_from"] for row in pending_df.collect()] == [run(2)]
    assert count_files_read(pending_df) == 1


def test_line_item_checks_share_one_scan(large_scale, awkward):
    scans = get_scanned_columns(quality.dq_staging_checks(large_scale, awkward.folder))
    assert sum("l_orderkey" in scan for scan in scans) == 1


def test_unique_and_relationship_checks_reuse_exchange(large_scale, awkward):
    results_df = quality.dq_staging_checks(large_scale, awkward.folder)
    results_df.collect()
    assert "ReusedExchange" in physical_plan(results_df)


@pytest.mark.parametrize(
    "name", ["int_lineitems_enriched", "mart_orders", "mart_revenue_by_month"]
)
def test_hot_key_detection_samples_table_once(large_scale, awkward, monkeypatch, name):
    session = large_scale.newSession()
    sampled_sessions = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataframe_cls = type(session.range(0))
    original_sample = dataframe_cls.sample

    def spy_sample(df, *args, **kwargs):
        sampled_sessions.append(df.sparkSession)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", spy_sample)
    QUERIES[name](session, awkward.folder)
    assert sampled_sessions.count(session) == 1


def test_certification_scans_line_items_once_plus_once_per_output_table(
    clean, warehouse
):
    sources = clean.sources()
    sources.validate()
    with jobs_reading(f"{clean.folder}/{schemas.LINEITEMS.table}") as targets:
        certify(sources, CertifiedSources(warehouse))
    assert [target.startswith(warehouse.root) for target in targets] == [
        False,
        True,
        True,
    ]


@pytest.fixture
def two_loads(large_scale, landing, warehouse) -> tuple[Sources, Warehouse]:
    """Return sources with orders loaded on June 1 and 3, and a warehouse, using ``large_scale``."""
    rows_by_source = {
        schemas.ORDERS: [rows.order(day, loaded_at=run(day)) for day in (1, 3)],
        schemas.LINEITEMS: [rows.line(1, loaded_at=run(day)) for day in (1, 3)],
    }
    landing.add_all(rows.make_valid_tables() | rows_by_source)
    large_scale_warehouse = Warehouse(large_scale, warehouse.root, warehouse.namespace)
    return Sources(large_scale, landing.folder), large_scale_warehouse


def test_change_detection_reads_no_stored_rows_for_new_days(two_loads, monkeypatch):
    captured_dfs = []
    original_changed = incremental._changed

    def spy_changed(daily_df, stored_df, key):
        if any(two_loads[1].namespace in file for file in stored_df.inputFiles()):
            captured_dfs.append(stored_df)
        return original_changed(daily_df, stored_df, key)

    monkeypatch.setattr(incremental, "_changed", spy_changed)
    IncrementalRevenue(*two_loads).update(run(2), None)
    assert [count_rows_read(stored_df) for stored_df in captured_dfs] == [0, 0]


def test_incremental_revenue_writes_facts_once_and_looks_up_orders_once(two_loads):
    loader = IncrementalRevenue(*two_loads)
    state_dir = f"{loader.warehouse.namespace}/warehouse/state"
    with jobs_reading(f"{state_dir}/{loader.line_sums.name}") as targets:
        loader.update(run(2))
    [facts_path] = targets
    assert f"{state_dir}/mart_revenue_by_month_facts" in facts_path

    with jobs_reading(f"{state_dir}/{loader.orders.name}") as targets:
        loader.update(None)
    # One read each to compare new rows, list changed orders and fetch affected orders.
    assert len(targets) == 3


@pytest.mark.parametrize(
    ("copies", "written_to"), [(0, "incremental_mart"), (20, "scratch-")]
)
def test_order_facts_are_materialized_only_when_order_key_is_skewed(
    two_loads, landing, monkeypatch, copies, written_to
):
    orders = [
        rows.order(key, by=key % 2 or None, loaded_at=run(1)) for key in range(10, 50)
    ]
    orders_with_nulls = [
        rows.order(None, loaded_at=run(1)),
        rows.order(50, loaded_at=run(1), day=None),
    ]
    landing.add(
        schemas.ORDERS,
        [*orders, *orders_with_nulls, *orders_with_nulls, *orders[:1] * copies],
    )
    captured_dfs = []
    original_order_mart = marts.order_mart
    monkeypatch.setattr(
        marts,
        "order_mart",
        lambda df: captured_dfs.append(df) or original_order_mart(df),
    )
    loader = IncrementalOrders(*two_loads)
    line_sums_path = (
        f"{loader.warehouse.namespace}/warehouse/state/{loader.line_sums.name}"
    )
    with jobs_reading(line_sums_path) as targets:
        mart_df = loader.load(None)

    [target] = targets
    assert written_to in target
    [enriched_df] = [
        df for df in captured_dfs if landing.folder in "".join(df.inputFiles())
    ]
    assert re.search(
        r"hashpartitioning\(customer_id#\d+L, _salt", physical_plan(enriched_df)
    )
    assert_matches_sql(mart_df.drop("last_load"), "mart_orders", landing.folder)


def make_disjoint_tables(partition_index: int, batch_index: int = 0) -> dict:
    """Build synthetic source rows with a distinct key range and month per ``partition_index``."""
    key = (partition_index << 20) + 1
    event_time = run(15) - timedelta(days=31 * (STATE_PARTITIONS - partition_index))
    record_id = key + 10 * batch_index
    load_time = run(2 + batch_index)
    event_fields = {"order_id": key, "customer_id": key}
    return {
        schemas.CUSTOMERS: [rows.customer(record_id, loaded_at=event_time)],
        schemas.ORDERS: (
            []
            if batch_index
            else [
                rows.order(
                    key, key, load_time, day=date(event_time.year, event_time.month, 1)
                )
            ]
        ),
        schemas.LINEITEMS: [rows.line(key, loaded_at=load_time)],
        schemas.ORDER_CHANGES: [
            rows.change(record_id, key, event_time, price=batch_index)
        ],
        schemas.ORDER_EVENTS: [
            rows.event(record_id, "order_placed", event_time, **event_fields),
            rows.event(record_id + 1, "photo_uploaded", event_time, **event_fields),
        ],
        schemas.ORDER_UPLOADS: [
            rows.upload(
                record_id, f"{CSV_HEADER}\n{key},{key},O,1.00,2025-06-01", event_time
            )
        ],
        schemas.CUSTOMER_PULLS: [rows.pull(record_id, key, "{}", load_time)],
    }


def catch_up(job: str, landing, warehouse) -> None:
    if job in JOBS:
        JOBS[job](landing.sources(), warehouse).start().awaitTermination()
    elif job == "pulls":
        contacts = CustomerContacts(warehouse)
        contacts.load_accounts(landing.staging().with_load_day(CUSTOMERS))
        contacts.merge_pulls(landing.sources().read(schemas.CUSTOMER_PULLS))
    else:
        {"orders": IncrementalOrders, "revenue": IncrementalRevenue}[job](
            landing.sources(), warehouse
        ).update(None)


@pytest.mark.parametrize("job", [*JOBS, "pulls", "orders", "revenue"])
def test_small_batch_with_late_arriving_key_uses_only_affected_partitions(
    landing, warehouse, partitions_used, job
):
    def ingest_batch(partition_indices, batch_index):
        datasets = [
            make_disjoint_tables(index, batch_index) for index in partition_indices
        ]
        rows_by_source = {
            source: [row for dataset in datasets for row in dataset[source]]
            for source in datasets[0]
        }
        landing.add_all(
            {
                source: new_rows
                for source, new_rows in rows_by_source.items()
                if new_rows
            }
        )
        catch_up(job, landing, warehouse)

    landing.add(schemas.NATIONS, [rows.nation(0)]).add(
        schemas.REGIONS, [rows.region(0)]
    )
    ingest_batch(range(STATE_PARTITIONS), batch_index=0)
    assert len(partitions_used.written) >= STATE_PARTITIONS
    if job == "customer_refresh":
        ingest_batch([1], batch_index=1)
    for partitions in vars(partitions_used).values():
        partitions.clear()
    ingest_batch([0, STATE_PARTITIONS - 1], batch_index=2)
    for partitions in vars(partitions_used).values():
        tables = [table for table, _ in partitions]
        assert max(map(tables.count, tables)) == 2
