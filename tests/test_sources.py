"""Tests for reading sources and validating their schemas across storage locations."""

import os
from datetime import datetime

import pyarrow as pa
import pytest

from ordermill.errors import SourceContractError
from ordermill.models.staging import Staging, publish_staging
from ordermill.quality.queries import dq_source_contract
from ordermill.sources import DropFolder, Load, Sources, schemas
from ordermill.streaming import CurrentOrders, UploadedOrders
from tests.support import rows
from tests.support.compare import collect_sorted_rows
from tests.support.landing import to_arrow_table
from tests.support.rows import CSV_HEADER, run


def test_contract_error_lists_all_missing_and_retyped_columns(landing):
    orders = to_arrow_table(schemas.ORDERS, [rows.order(1)]).drop_columns(
        ["o_orderkey", "o_clerk"]
    )
    regions = pa.table({"r_regionkey": ["0"], "r_name": ["NORTH"], "r_comment": [""]})
    sources = (
        landing.add_file(schemas.ORDERS, orders)
        .add_file(schemas.REGIONS, regions)
        .sources()
    )
    with pytest.raises(SourceContractError) as exc_info:
        sources.validate([schemas.ORDERS, schemas.REGIONS])
    assert str(exc_info.value).split("; ") == [
        "raw_orders.o_orderkey is missing",
        "raw_orders.o_clerk is missing",
        "raw_regions.r_regionkey is retyped",
    ]
    with pytest.raises(SourceContractError, match="o_orderkey"):
        sources.read(schemas.ORDERS)


@pytest.mark.parametrize("place", [0, 1, 2])
def test_missing_or_retyped_column_in_any_file_violates_contract(landing, place):
    valid_table = to_arrow_table(schemas.LINEITEMS, [rows.line(1)])
    invalid_table = valid_table.drop_columns(["l_tax", "l_quantity"]).append_column(
        "l_quantity", [["one"]]
    )
    for file_index in range(3):
        landing.add_file(
            schemas.LINEITEMS,
            invalid_table if file_index == place else valid_table,
            f"load_date=2025-06-0{file_index + 1}",
        )
    with pytest.raises(
        SourceContractError, match="l_quantity is retyped; .*l_tax is missing$"
    ):
        landing.staging().lineitems.count()


def test_validates_files_on_filesystem_only_spark_can_read(spark, landing):
    regions = to_arrow_table(schemas.REGIONS, [rows.region(1)])
    landing.add_file(schemas.REGIONS, regions).add_file(
        schemas.REGIONS, regions.drop_columns("r_name")
    )
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.landed.link./in", f"file://{landing.folder}")
    with pytest.raises(SourceContractError, match="r_name is missing"):
        Sources(session, "viewfs://landed/in").read(schemas.REGIONS)


def test_reads_files_with_mixed_integer_widths(landing):
    int64_table = to_arrow_table(schemas.REGIONS, [rows.region(2**40)])
    int32_table = int64_table.set_column(0, "r_regionkey", pa.array([1], pa.int32()))
    landing.add_file(schemas.REGIONS, int32_table).add_file(
        schemas.REGIONS, int64_table
    )
    assert collect_sorted_rows(landing.staging().regions, "region_id") == [
        (1,),
        (2**40,),
    ]


def test_missing_table_violates_contract(landing):
    with pytest.raises(SourceContractError, match="raw_orders is missing"):
        landing.sources().read(schemas.ORDERS)


def test_contract_allows_added_reordered_recased_and_narrower_columns(
    landing, warehouse
):
    int16_keys = pa.array([3], pa.int16())
    regions = pa.table(
        {"extra": [1.5], "R_COMMENT": ["c"], "r_name": ["n"], "r_regionkey": int16_keys}
    )
    landing.add_file(schemas.REGIONS, regions)
    publish_staging(landing.sources(), warehouse, ["stg_regions"])
    for staged_df in (landing.staging().regions, warehouse.view("staging.stg_regions")):
        assert staged_df.dtypes[0] == ("region_id", "bigint")
        assert collect_sorted_rows(staged_df) == [(3, "n", "c")]


def test_contract_check_covers_raw_and_shared_deliveries(spark, awkward):
    statuses = {
        row[:3]: row[3] for row in dq_source_contract(spark, awkward.folder).collect()
    }
    raw_drift = {
        key[2]: status
        for key, status in statuses.items()
        if key[0] == "raw" and status != "ok"
    }
    assert raw_drift == {"loaded_at": "added"}
    assert statuses["shared", "supplier", "s_suppkey"] == "ok"
    assert statuses["shared", "supplier", "s_rating"] == "added"
    assert statuses["shared", "orders", "o_clerk"] == "missing"
    assert statuses["shared", "orders", "o_totalprice"] == "retyped"
    assert statuses["shared", "orders", "o_orderdate"] == "retyped"
    with pytest.raises(SourceContractError, match="shared orders.o_clerk is missing"):
        dq_source_contract(spark, awkward.folder, strict=True)


def test_load_window_includes_start_and_excludes_end(landing):
    landing.add(
        schemas.ORDERS, [rows.order(day, loaded_at=run(day)) for day in (1, 2, 3)]
    )
    landing.add(schemas.CUSTOMERS, [rows.customer(1)])
    staging = Staging(Load(landing.sources(), run(2), run(3)))
    assert collect_sorted_rows(staging.orders, "order_id") == [(2,)]
    assert staging.customers.count() == 1


def test_reads_sources_from_orc_catalog_tables(spark, landing, warehouse):
    landing.add(schemas.ORDERS, [rows.order(1)])
    landing.add(schemas.ORDER_CHANGES, [rows.change(1, key=7, at=run(1))])
    spark.sql("CREATE SCHEMA landed")
    for source in (schemas.ORDERS, schemas.ORDER_CHANGES):
        landing.sources().delivered(source).write.saveAsTable(
            f"landed.{source.table}", "orc"
        )

    sources = Sources(spark, "catalog:landed")
    publish_staging(sources, warehouse, ["stg_orders"])
    expected = collect_sorted_rows(landing.staging().orders)
    assert collect_sorted_rows(Staging(sources).orders) == expected
    assert collect_sorted_rows(warehouse.view("staging.stg_orders")) == expected
    assert collect_sorted_rows(
        CurrentOrders(sources, warehouse).catch_up(), "order_id"
    ) == [(7,)]


def test_ingests_csv_uploads_from_drop_folder(spark, tmp_path, warehouse):
    def write_upload(relative_path, mtime, *lines):
        file = tmp_path / "drop" / relative_path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join(lines))
        os.utime(file, (mtime, mtime))

    sources = DropFolder(spark, tmp_path, tmp_path / "drop", tmp_path / "archive")
    job = UploadedOrders(sources, warehouse)
    write_upload(
        "42/monday.csv",
        1,
        CSV_HEADER,
        "1,42,O,10.00,2025-06-02",
        "2,42,O,10.00,2025-06-02",
    )
    write_upload("42/notes.txt", 1, "not an upload")
    job.catch_up()
    write_upload("42/monday.csv", 2, CSV_HEADER, "2,42,F,10.00,2025-06-02")
    write_upload("42/SUNDAY.CSV", 0, CSV_HEADER, "3,42,P,10.00,2025-06-01")
    write_upload("43/other.csv", 3, "no,such,columns")

    assert collect_sorted_rows(job.catch_up(), "order_id", "order_status") == [
        (1, "O"),
        (2, "F"),
        (3, "P"),
    ]
    quarantined_files = collect_sorted_rows(
        job.quarantine.files.read(), "file_name", "customer_id", "uploaded_at"
    )
    assert quarantined_files == [
        ("notes.txt", 42, datetime(1970, 1, 1, 0, 0, 1)),
        ("other.csv", 43, datetime(1970, 1, 1, 0, 0, 3)),
    ]
    assert sources.read(schemas.ORDER_UPLOADS).count() == 5
