"""Tests that ingestion loads valid records, quarantines invalid ones and is idempotent.

All names, contact details and malformed records are synthetic test data.
"""

from ordermill.ingest import queries
from ordermill.sources import schemas
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.rows import CSV_HEADER, run


def test_each_order_is_written_once_to_clean_or_quarantine_table(
    spark, clean, warehouse
):
    clean.add(
        schemas.ORDERS,
        [rows.order(1), rows.order(3, by=9, status="o", price=7, day=None)],
    )
    for _ in range(2):
        queries.orders_quarantine(spark, clean.folder, warehouse.root)
    assert collect_sorted_rows(
        warehouse.table("clean.orders").read(), "order_id", "copies"
    ) == [(1, 2), (2, 1)]
    quarantined_rows = collect_sorted_rows(
        warehouse.table("quarantine.orders").read(), "order_total_price", "reasons"
    )
    assert quarantined_rows == [(7, "unknown_customer,bad_status,null_date")]


def test_quarantine_preserves_malformed_lines_and_rejected_file_content(
    spark, landing, warehouse
):
    records = [
        "1,1,O,1.00,2025-06-01",
        "",
        "1,1,O",
        '1,1,O,1.00,"2025',
        "x,1,O,1.00,2025-02-29",
    ]
    invalid_header_csv = "order_no,o_custkey,o_orderstatus,o_totalprice\n1,1,O,1.00"
    contents = ["\r\n".join([CSV_HEADER, *records]), invalid_header_csv, "\n"]
    landing.add(
        schemas.ORDER_UPLOADS,
        [rows.upload(*id_and_content) for id_and_content in enumerate(contents)],
    )
    for _ in range(2):
        report = queries.upload_load_report(spark, landing.folder, warehouse.root)

    assert collect_sorted_rows(report) == [
        (0, "loaded", None, 4, 1),
        (1, "rejected", "o_orderkey,o_orderdate", 1, 0),
        (2, "empty", None, 0, 0),
    ]
    assert collect_sorted_rows(warehouse.table("quarantine.upload_records").read()) == [
        (0, 4, "field_count", records[2]),
        (0, 5, "open_quote", records[3]),
        (0, 6, "bad_o_orderkey,bad_o_orderdate", records[4]),
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine.upload_files").read(), "content"
    ) == [(invalid_header_csv,)]


def test_customer_upsert_sets_clears_or_preserves_fields(spark, landing, warehouse):
    landing.add(schemas.CUSTOMERS, [rows.customer(1, c_phone="555", loaded_at=run(2))])
    pulls = [
        rows.pull(1, 1, '{"c_address": "Older than the account"}', run(2)),
        rows.pull(
            2,
            1,
            '{"c_phone": null, "c_name": 5, "c_email": "a@example.invalid"}',
            run(3),
        ),
        rows.pull(3, 2, '{"c_name": "New"}', run(1)),
        rows.pull(4, 1, '{"c_name": "Cut', run(4)),
        rows.pull(5, None, "{}", run(4)),
    ]
    landing.add(schemas.CUSTOMER_PULLS, pulls * 2)
    for _ in range(2):
        customers = queries.customer_pull_upsert(spark, landing.folder, warehouse.root)

    assert collect_sorted_rows(customers) == [
        (1, "Studio 1", None, None, "BUILDING", "a@example.invalid", 1, "updated"),
        (2, "New", None, None, None, None, 1, "inserted"),
    ]
    quarantined_rows = collect_sorted_rows(
        warehouse.table("quarantine.customer_pulls").read(), "pull_id", "reason"
    )
    assert quarantined_rows == [(4, "broken_payload"), (5, "no_customer")]
