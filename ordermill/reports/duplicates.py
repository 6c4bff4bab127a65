"""Entity resolution: find duplicate customer accounts by shared phone number or address."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.components import connected_components
from ordermill.operators.joins import lookup_join
from ordermill.session import materialize

MIN_PHONE_DIGITS = 7


def group_linked_accounts(accounts: DataFrame) -> DataFrame:
    """Label each account with the lowest customer ID and the size of its connected component."""
    components = connected_components(build_account_links(accounts))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    members = materialize(lookup_join(components, groups, "component"))
    return accounts.join(members, F.col("customer_id") == F.col("node"), "left").select(
        "customer_id",
        F.coalesce("group_id", "customer_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def build_account_links(accounts: DataFrame) -> DataFrame:
    """Link each account to the lowest ID sharing its phone and the lowest ID sharing its address.

    This yields the same connected components as linking all pairs, with at most two outgoing edges
    per account.
    """
    contacts = accounts.select(
        F.col("customer_id").alias("left"),
        F.posexplode(F.array(_normalize_phone(), _normalize_address())).alias(
            "kind", "contact"
        ),
    ).filter(F.col("contact").isNotNull())
    shared_contacts = materialize(
        contacts.groupBy("kind", "contact")
        .agg(F.min("left").alias("right"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "left", "right"
    )
    return edges.filter(F.col("left") != F.col("right"))


def _normalize_phone() -> Column:
    """Strip non-digits from the phone number, returning null if too few digits remain."""
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _normalize_address() -> Column:
    """Trim the address and lowercase its ASCII letters, returning null if the result is empty."""
    return F.nullif(
        F.translate(F.trim("customer_address"), ascii_uppercase, ascii_lowercase),
        F.lit(""),
    )
