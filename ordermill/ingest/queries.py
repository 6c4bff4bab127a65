"""Predefined ingestion jobs.

Each job writes its tables to ``warehouse_dir``, or to a temporary warehouse if none is given.
Jobs are idempotent: rerunning one adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.ingest import uploads
from ordermill.ingest.orders import split_orders
from ordermill.ingest.pulls import PAYLOAD_COLUMNS, CustomerContacts
from ordermill.models.staging import CUSTOMERS, Staging
from ordermill.operators.joins import union_all
from ordermill.session import materialize
from ordermill.sources import Sources
from ordermill.sources.schemas import CUSTOMER_PULLS, ORDER_UPLOADS
from ordermill.storage import Warehouse


def orders_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Split orders into clean and quarantine tables, and report destinations and rejection reasons."""
    tables = split_orders(
        Staging.at(spark, data_dir), Warehouse.at(spark, warehouse_dir)
    )
    return union_all(
        [
            table.read().select(
                "order_id", "copies", "reasons", F.lit(layer).alias("destination")
            )
            for layer, table in tables.items()
        ]
    )


def upload_load_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate uploads, quarantine invalid files and records, and return a per-file load report."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    quarantine = uploads.UploadQuarantine(
        warehouse.table("quarantine.upload_files"),
        warehouse.table("quarantine.upload_records"),
    )
    files = uploads.inspect_files(Sources.at(spark, data_dir).read(ORDER_UPLOADS))
    # Materialize so each file is split into lines once. Only rejected files still need raw content.
    rejected_content = F.when(F.col("status") == "rejected", F.col("content"))
    files = materialize(files.withColumn("content", rejected_content))
    quarantine.add(files, uploads.parse_records(files))
    return uploads.build_load_report(files, quarantine.records.read())


def customer_pull_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the contact changes pulled from the booking system and return the customer table."""
    sources = Sources.at(spark, data_dir)
    contacts = CustomerContacts(Warehouse.at(spark, warehouse_dir))
    contacts.load_accounts(Staging(sources).with_load_day(CUSTOMERS))
    contacts.merge_pulls(sources.read(CUSTOMER_PULLS))
    return contacts.table.read().select(
        "customer_id", *PAYLOAD_COLUMNS.values(), "pulls_applied", "action"
    )
