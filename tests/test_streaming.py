"""Streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

from datetime import timedelta

import pytest

from ordermill import streaming
from ordermill.errors import SourceContractError
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.landing import to_arrow_table
from tests.support.rows import CSV_HEADER, change, event, run

EXACT_JOBS = {
    "stream_cdc_orders": streaming.CurrentOrders,
    "stream_cdc_history": streaming.OrderVersions,
    "stream_event_staging": streaming.StagedEvents,
    "stream_events_daily": streaming.DailyEvents,
    "stream_revenue_by_segment": streaming.OrderIntake,
    "stream_shipment_delays": streaming.ShipmentDelays,
    "stream_photo_upload_sessions": streaming.PhotoSessions,
    "stream_feed_health": streaming.FeedHealth,
    "stream_order_uploads": streaming.UploadedOrders,
    "stream_upload_refresh": streaming.CustomerRefresh,
}


@pytest.fixture
def deliver(landing):
    """Write a new file to a job's source and process all available data."""

    def land_and_process(job, *records):
        landing.add(job.source, records)
        return job.catch_up()

    return land_and_process


def test_late_update_does_not_restore_deleted_order(landing, warehouse, deliver):
    job = streaming.CurrentOrders(landing.sources(), warehouse)
    deliver(
        job, change(2, key=1, at=run(2), op="d"), change(3, key=2, at=run(2), op="x")
    )
    assert deliver(job, change(1, key=1, at=run(1))).isEmpty()
    assert collect_sorted_rows(job.quarantine.read(), "change_id", "reason") == [
        (3, "unknown_op")
    ]


def test_late_change_splits_existing_version(landing, warehouse, deliver):
    job = streaming.OrderVersions(landing.sources(), warehouse)
    assert (
        deliver(job, change(1, key=1, at=run(1)), change(3, key=1, at=run(3))).count()
        == 1
    )
    versions_df = deliver(job, change(2, key=1, at=run(2), status="P"))
    assert collect_sorted_rows(versions_df, "change_id", "valid_to") == [
        (1, run(2)),
        (2, run(3)),
        (3, None),
    ]


def test_duplicates_stay_in_raw_table_only_and_survive_compaction(
    landing, warehouse, deliver, monkeypatch
):
    monkeypatch.setattr("ordermill.storage.table.MAX_APPENDS", 1)
    job = streaming.StagedEvents(landing.sources(), warehouse)
    deliver(job, event(1, "order_paid", run(1)))
    staged_df = deliver(job, event(1, "order_paid", run(1)), event(2, None, None))
    assert (job.raw.read().count(), staged_df.count()) == (3, 2)
    assert len(job.raw.read().inputFiles()) == 1


def test_daily_counts_include_events_up_to_exactly_one_day_late(
    landing, warehouse, deliver
):
    job = streaming.DailyEvents(landing.sources(), warehouse)
    daily_df = deliver(
        job,
        event(1, "order_paid", run(1), received_at=run(2)),
        event(2, "order_paid", run(1), received_at=run(2) + timedelta(microseconds=1)),
        event(3, "order_paid", None),
    )
    assert collect_sorted_rows(daily_df) == [(run(1).date(), "order_paid", 1, None)]
    assert collect_sorted_rows(job.rejected.read(), "reason") == [
        ("no_event_time",),
        ("too_late",),
    ]


def test_each_batch_reads_latest_customer_data(clean, warehouse, deliver):
    job = streaming.OrderIntake(clean.sources(), warehouse)
    deliver(job, event(1, "order_placed", run(1)))
    clean.add(schemas.CUSTOMERS, [rows.customer(3, c_mktsegment="HOUSEHOLD")])
    windows_df = deliver(job, event(2, "order_placed", run(1), customer_id=3))
    assert collect_sorted_rows(windows_df.groupBy("market_segment").count()) == [
        ("BUILDING", 4),
        ("HOUSEHOLD", 4),
    ]


def test_delay_alert_is_raised_after_deadline_and_cleared_by_late_event(
    landing, warehouse, deliver
):
    job = streaming.ShipmentDelays(landing.sources(), warehouse)
    placed_event = event(1, "order_placed", run(1), order_id=7)
    assert deliver(job, placed_event, event(2, None, run(11))).isEmpty()
    assert collect_sorted_rows(deliver(job, event(3, None, run(12)))) == [
        (7, run(1), run(11), None)
    ]
    assert deliver(job, event(4, "order_shipped", run(11), order_id=7)).isEmpty()


def test_late_upload_merges_two_sessions(landing, warehouse, deliver):
    first, middle, last = (
        event(minutes, "photo_uploaded", run(1) + timedelta(minutes=minutes))
        for minutes in (0, 30, 60)
    )
    job = streaming.PhotoSessions(landing.sources(), warehouse)
    assert deliver(job, first, last).count() == 2
    assert collect_sorted_rows(deliver(job, middle, last)) == [
        (1, run(1), run(1, hour=7), 3)
    ]


def test_upload_reassigns_order_to_another_customer(clean, warehouse, deliver):
    def make_order_upload(customer_id):
        return rows.upload(
            customer_id, f"{CSV_HEADER}\n1,{customer_id},O,100000.00,2025-06-01"
        )

    job = streaming.CustomerRefresh(clean.sources(), warehouse)
    columns = ("customer_id", "total_orders", "customer_tier")
    assert collect_sorted_rows(
        deliver(job, make_order_upload(customer_id=2)), *columns
    ) == [(2, 2, "Silver")]
    refreshed_df = deliver(job, make_order_upload(customer_id=3))
    assert collect_sorted_rows(refreshed_df, *columns) == [
        (2, 1, "Bronze"),
        (3, 1, "Silver"),
    ]
    clean.add(schemas.ORDERS, [rows.order(9, by=4)])
    assert collect_sorted_rows(
        deliver(job, make_order_upload(customer_id=4)), *columns
    ) == [
        (2, 1, "Bronze"),
        (4, 2, "Silver"),
    ]


def test_late_upload_extends_session_spanning_week_boundary(
    landing, warehouse, deliver
):
    uploads = [
        event(n, "photo_uploaded", run(6) + n * timedelta(minutes=30))
        for n in range(200)
    ]
    job = streaming.PhotoSessions(landing.sources(), warehouse)
    deliver(job, *uploads[1:])
    assert collect_sorted_rows(
        deliver(job, uploads[0]), "session_start", "uploads"
    ) == [(run(6), 200)]


def test_distinguishes_oversized_from_malformed_payloads(landing, warehouse, deliver):
    payloads = [
        '{"a": ' + "1" * 1001 + "}",
        '{"' + "k" * 60_000 + '": 1}',
        '{"a": ' * 1000 + "1" + "}" * 1000,
        '{"a": "' + "x" * 2000,
    ]
    job = streaming.StagedEvents(landing.sources(), warehouse)
    deliver(
        job,
        *[event(i, None, None, payload=payload) for i, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(job.oversized(), "event_id") == [(0,), (1,), (2,)]


def test_missing_source_column_fails_job(landing, warehouse):
    changes = to_arrow_table(schemas.ORDER_CHANGES, [change(1, key=1, at=run(1))])
    landing.add_file(schemas.ORDER_CHANGES, changes.drop_columns("op"))
    job = streaming.CurrentOrders(landing.sources(), warehouse)
    with pytest.raises(SourceContractError, match="order_cdc.op is missing"):
        job.catch_up()
    assert not job.quarantine.exists


def test_running_job_picks_up_new_files(landing, warehouse):
    landing.add(schemas.ORDER_CHANGES, [change(1, key=1, at=run(1))])
    job = streaming.CurrentOrders(landing.sources(), warehouse)
    query = job.start(every=timedelta(seconds=1))
    try:
        query.processAllAvailable()
        landing.add(schemas.ORDER_CHANGES, [change(2, key=2, at=run(2))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.read(), "order_id") == [(1,), (2,)]
    assert job.orders.progress == {"query": query.id, "batch": 1}


def test_reads_date_partitioned_source(landing, warehouse):
    job = streaming.StagedEvents(landing.sources(), warehouse)
    for day in (1, 2):
        events = [event(1, None, None), event(day + 1, None, None)]
        landing.add(job.source, events, partition=f"load_date={run(day).date()}")
    staged_df = job.catch_up()
    assert "load_date" not in staged_df.columns
    assert collect_sorted_rows(staged_df, "event_id") == [(1,), (2,), (3,)]
