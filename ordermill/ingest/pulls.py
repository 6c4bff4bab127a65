"""Upsert partial contact updates, pulled from a booking system, into the customer table."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import first_matching_label
from ordermill.functions.payloads import (
    is_json_null,
    get_json_field,
    may_exceed_parser_limits,
    with_json_object,
)
from ordermill.operators.joins import lookup_join, union_all
from ordermill.session import run_concurrently, materialize
from ordermill.sources.schemas import LOAD_DATE, LOAD_TIME
from ordermill.storage import Warehouse, by_key_range, pending_runs, run_sizes

# Maps payload keys to target columns. A string value sets the column, and a JSON null clears it.
PAYLOAD_COLUMNS = {
    "c_name": "customer_name",
    "c_address": "customer_address",
    "c_phone": "phone",
    "c_mktsegment": "market_segment",
    "c_email": "email",
}


class CustomerContacts:
    """Customer contact data, built by applying all subsequent pulls to each account.

    Accounts and parsed pulls are partitioned the same way as the output table, so out-of-order or
    backdated records are applied correctly and affect only their customer's partition.
    """

    def __init__(self, warehouse: Warehouse):
        partitioned_table = partial(
            warehouse.table, partition_by=by_key_range("customer_id")
        )
        self.table = partitioned_table("clean.customers")
        self.accounts = partitioned_table("state.customer_accounts")
        self.pulls = partitioned_table("state.customer_pulls")
        self.quarantine = partitioned_table("quarantine.customer_pulls")

    def load_accounts(self, accounts: DataFrame) -> None:
        """Upsert the staged ``accounts`` that are not already stored with the same load time."""
        key_columns = ("customer_id", LOAD_TIME)
        sizes = run_sizes(accounts, LOAD_DATE, key_columns)
        if pending := pending_runs(self.accounts, "accounts", sizes):
            candidates = accounts.filter(pending.include(LOAD_DATE))
            new_accounts = materialize(
                self.accounts.without_stored(candidates, *key_columns)
            )
            if self.pulls.exists:
                contacts = apply_pulls(
                    new_accounts,
                    self.pulls.matching(new_accounts.select("customer_id")),
                )
            else:
                contacts = _to_initial_contacts(new_accounts)
            self.table.upsert(contacts, ["customer_id"], pending.progress)
            # Write the accounts last so that a retry still treats them as new.
            self.accounts.upsert(new_accounts, ["customer_id"], pending.progress)

    def merge_pulls(self, pulls: DataFrame) -> None:
        """Update the customers that have new pulls. The first merge adds the email column."""
        pulls = pulls.withColumn("day", F.to_date("pulled_at"))
        if pending := pending_runs(self.pulls, "pulls", run_sizes(pulls, "day")):
            parsed = materialize(
                parse_pulls(pulls.filter(pending.include("day")).distinct())
            )
            invalid_pulls = self.quarantine.without_stored(
                parsed.filter(~_is_valid_pull()), "pull_id"
            )
            new_pulls = self.pulls.without_stored(
                parsed.filter(_is_valid_pull()), "pull_id"
            )
            run_concurrently(
                self.table.spark,
                partial(self._update_customers, new_pulls, pending.progress),
                partial(
                    self.quarantine.append,
                    invalid_pulls.drop(*PAYLOAD_COLUMNS.values()),
                    pending.progress,
                ),
            )
            self.pulls.append(new_pulls, pending.progress)

    def _update_customers(self, new_pulls: DataFrame, progress: dict) -> None:
        affected_ids = materialize(new_pulls.select("customer_id").distinct())
        pulls = (
            union_all([self.pulls.matching(affected_ids), new_pulls])
            if self.pulls.exists
            else new_pulls
        )
        updated = apply_pulls(self.accounts.matching(affected_ids), pulls)
        self.table.replace_keys(affected_ids, updated, progress)


def parse_pulls(pulls: DataFrame) -> DataFrame:
    """Parse each pull into one struct per updated column, with a ``reason`` if it is invalid.

    The struct distinguishes an explicit null from a field that is absent from the payload.
    """

    def parse_change(key: str) -> Column:
        value = get_json_field("document", key, "string")
        is_set = value.isNotNull() | is_json_null("document", key)
        return F.when(is_set, F.struct(value.alias("value")))

    reasons = {
        "no_customer": F.col("c_custkey").isNull(),
        "oversized_payload": F.col("document").isNull()
        & may_exceed_parser_limits("payload"),
        "broken_payload": F.col("document").isNull(),
    }
    return with_json_object(pulls, "payload", "document").select(
        "pull_id",
        F.col("c_custkey").alias("customer_id"),
        "pulled_at",
        *[parse_change(key).alias(column) for key, column in PAYLOAD_COLUMNS.items()],
        first_matching_label(reasons).alias("reason"),
        F.when(first_matching_label(reasons).isNotNull(), F.col("payload")).alias(
            "payload"
        ),
    )


def apply_pulls(accounts: DataFrame, pulls: DataFrame) -> DataFrame:
    """Merge distinct, valid ``pulls`` into ``accounts`` if made after the account's load time."""
    joined = lookup_join(
        pulls, accounts.select("customer_id", LOAD_TIME), "customer_id"
    )
    is_new_customer = F.col(LOAD_TIME).isNull()
    columns = PAYLOAD_COLUMNS.values()

    def get_latest_change(column: str) -> Column:
        sort_key = F.when(F.col(column).isNotNull(), F.struct("pulled_at", "pull_id"))
        return F.max_by(column, sort_key).alias(f"_{column}")

    def apply_change(column: str) -> Column:
        account_value = F.col(column) if column in accounts.columns else None
        change = F.col(f"_{column}")
        return (
            F.when(change.isNotNull(), change["value"])
            .otherwise(account_value)
            .alias(column)
        )

    changes = (
        joined.filter(is_new_customer | (F.col("pulled_at") > F.col(LOAD_TIME)))
        .groupBy("customer_id")
        .agg(F.count("*").alias("pulls_applied"), *map(get_latest_change, columns))
    )
    actions = {"inserted": is_new_customer, "updated": F.col("pulls_applied") > 0}
    return accounts.join(changes, "customer_id", "full").select(
        "customer_id",
        *map(apply_change, columns),
        F.zeroifnull("pulls_applied").alias("pulls_applied"),
        first_matching_label(actions, "kept").alias("action"),
    )


def _is_valid_pull() -> Column:
    return F.col("reason").isNull()


def _to_initial_contacts(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "customer_id",
        *[column for column in PAYLOAD_COLUMNS.values() if column in accounts.columns],
        F.lit(0).cast("long").alias("pulls_applied"),
        F.lit("kept").alias("action"),
    )
