"""Validate the order CSV files uploaded by studios."""

from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.csv_text import parse_csv_fields, split_csv_lines
from ordermill.functions.labels import (
    ORDER_STATUSES,
    all_matching_labels,
    first_matching_label,
)
from ordermill.functions.numbers import MONEY_TYPE
from ordermill.operators.columns import with_column_evaluated_once
from ordermill.operators.keyed import get_latest_per_key
from ordermill.operators.sizes import repartition_for_parallelism
from ordermill.session import run_concurrently
from ordermill.storage import Table


class UploadField(NamedTuple):
    """A required CSV column: its staging ``name``, validation regex and target data type."""

    name: str
    pattern: str
    data_type: str


REQUIRED_FIELDS = {
    "o_orderkey": UploadField("order_id", "[0-9]{1,18}", "bigint"),
    "o_custkey": UploadField("customer_id", "[0-9]{1,18}", "bigint"),
    "o_orderstatus": UploadField("order_status", "|".join(ORDER_STATUSES), "string"),
    "o_totalprice": UploadField(
        "order_total_price", r"-?[0-9]{1,10}\.[0-9]{2}", MONEY_TYPE
    ),
    "o_orderdate": UploadField(
        "order_date", "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date"
    ),
}
ORDER_COLUMNS = tuple(field.name for field in REQUIRED_FIELDS.values())
# Sort order for deduplication: the last record for each order is kept.
RECORD_SORT_COLUMNS = ("uploaded_at", "upload_id", "line_number")


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Split each file into ``lines`` and validate its ``header`` to determine the load status."""
    empty_array = F.array().cast("array<string>")
    non_empty_lines = F.array_remove("lines", "")
    header = F.col("header")
    files = repartition_for_parallelism(uploads, "upload_id")
    files = with_column_evaluated_once(
        files, "lines", F.coalesce(split_csv_lines("content"), empty_array)
    )
    files = with_column_evaluated_once(
        files,
        "header",
        F.coalesce(parse_csv_fields(F.get(non_empty_lines, 0)), empty_array),
    )

    appears_once = [
        F.size(F.array_remove(header, name)) == F.size(header) - 1
        for name in REQUIRED_FIELDS
    ]
    statuses = {
        "loaded": reduce(and_, appears_once),
        "empty": F.size(non_empty_lines) == 0,
    }
    missing_columns = all_matching_labels(
        {name: ~F.array_contains(header, name) for name in REQUIRED_FIELDS}
    )
    return files.withColumns(
        {
            "header_line": F.array_position("lines", F.get(non_empty_lines, 0)),
            "status": first_matching_label(statuses, "rejected"),
            "missing_columns": F.when(F.size(non_empty_lines) > 0, missing_columns),
            "records": F.greatest(F.size(non_empty_lines) - 1, F.lit(0)).cast("long"),
        }
    )


def parse_records(files: DataFrame) -> DataFrame:
    """Parse the records of files that passed inspection, adding a ``reason`` to invalid records."""
    field_indices = {
        f"_{name}": F.array_position("header", name).cast("int") - 1
        for name in REQUIRED_FIELDS
    }
    lines = (
        files.filter(F.col("status") == "loaded")
        .withColumns({**field_indices, "_width": F.size("header")})
        .select("*", F.posexplode("lines").alias("_position", "line"))
        .withColumn("line_number", F.col("_position") + 1)
        .filter((F.col("line_number") > F.col("header_line")) & (F.col("line") != ""))
    )
    values = {
        field.name: _cast_field(F.get("fields", f"_{name}"), field)
        for name, field in REQUIRED_FIELDS.items()
    }
    parse_errors = {
        "open_quote": F.col("fields").isNull(),
        "field_count": F.size("fields") != F.col("_width"),
    }
    field_errors = {
        f"bad_{name}": F.col(field.name).isNull()
        for name, field in REQUIRED_FIELDS.items()
    }
    return (
        with_column_evaluated_once(lines, "fields", parse_csv_fields("line"))
        .withColumns(values)
        .withColumn(
            "reason",
            F.coalesce(
                first_matching_label(parse_errors), all_matching_labels(field_errors)
            ),
        )
        .select(*RECORD_SORT_COLUMNS, *ORDER_COLUMNS, "reason", "line")
    )


def get_latest_valid_orders(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each order."""
    valid_records = records.filter(F.col("reason").isNull()).select(
        *ORDER_COLUMNS, *RECORD_SORT_COLUMNS
    )
    return last_records(valid_records)


def last_records(orders: DataFrame) -> DataFrame:
    """Deduplicate uploaded orders, keeping the latest record for each."""
    return get_latest_per_key(orders, "order_id", RECORD_SORT_COLUMNS)


class UploadQuarantine(NamedTuple):
    """Quarantine tables for whole rejected ``files`` and for invalid ``records`` with a reason."""

    files: Table
    records: Table

    def add(
        self, files: DataFrame, records: DataFrame, progress: dict | None = None
    ) -> None:
        """Quarantine the inspected ``files`` and parsed ``records`` that failed validation."""
        rejected_files = files.filter(F.col("status") == "rejected").select(
            "upload_id",
            "file_name",
            "customer_id",
            "uploaded_at",
            "missing_columns",
            "content",
        )
        invalid_records = records.filter(F.col("reason").isNotNull()).select(
            "upload_id", "line_number", "reason", "line"
        )
        run_concurrently(
            self.files.spark,
            partial(_append_new_uploads, self.files, rejected_files, progress),
            partial(_append_new_uploads, self.records, invalid_records, progress),
        )


def build_load_report(files: DataFrame, invalid_records: DataFrame) -> DataFrame:
    """Return each inspected file's status, missing columns, and total and valid record counts."""
    invalid_counts = invalid_records.groupBy("upload_id").count()
    valid_count = F.when(
        F.col("status") == "loaded", F.col("records") - F.zeroifnull("count")
    )
    return files.join(invalid_counts, "upload_id", "left").select(
        "upload_id",
        "status",
        "missing_columns",
        "records",
        valid_count.otherwise(0).alias("good_records"),
    )


def _cast_field(text: Column, field: UploadField) -> Column:
    return F.when(
        text.rlike(rf"\A(?:{field.pattern})\z"), text.try_cast(field.data_type)
    )


def _append_new_uploads(table: Table, rows: DataFrame, progress: dict | None) -> None:
    """Append ``rows``. Without ``progress`` to detect reruns, skip uploads already in ``table``."""
    table.append(
        rows if progress else table.without_stored(rows, "upload_id"), progress
    )
