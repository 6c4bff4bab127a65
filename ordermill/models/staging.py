"""Staging layer: the only layer that references source column names.

It renames columns and derives amounts and delays for line items. It never filters, deduplicates or
cleans rows, so data quality checks see the data as delivered.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.skew import KeySkewProfile
from ordermill.session import run_concurrently
from ordermill.sources import Sources, schemas
from ordermill.sources.schemas import Source
from ordermill.storage import Warehouse


@dataclass(frozen=True)
class StagingModel:
    """A staging model. ``columns`` maps each name to a source column or (SQL, description) pair."""

    name: str
    source: Source
    description: str
    columns: dict[str, str | tuple[str, str]]

    @property
    def definitions(self) -> dict[str, tuple[str, str]]:
        """The SQL and description of each column. Renamed columns keep the source description."""
        return {
            name: (spec, self.source.describe(spec)) if isinstance(spec, str) else spec
            for name, spec in self.columns.items()
        }

    @property
    def expressions(self) -> list[str]:
        return [f"{sql} AS {name}" for name, (sql, _) in self.definitions.items()]

    @property
    def view(self) -> str:
        return f"staging.{self.name}"

    def publish(self, sources: Sources, warehouse: Warehouse) -> None:
        """Create the model's view, which reflects the raw table's contents at query time."""
        source_columns = ", ".join(sources.column_sql(self.source))
        source_sql = f"SELECT {source_columns} FROM {sources.relation(self.source)}"
        view_sql = f"SELECT {', '.join(self.expressions)} FROM ({source_sql})"
        descriptions = {name: text for name, (_, text) in self.definitions.items()}
        warehouse.publish_view(self.view, view_sql, self.description, descriptions)


ORDERS = StagingModel(
    "stg_orders",
    schemas.ORDERS,
    "Orders in their present state, one row per source row.",
    {
        "order_id": "o_orderkey",
        "customer_id": "o_custkey",
        "order_status": "o_orderstatus",
        "order_total_price": "o_totalprice",
        "order_date": "o_orderdate",
        "order_priority": "o_orderpriority",
        "clerk": "o_clerk",
        "ship_priority": "o_shippriority",
        "order_comment": "o_comment",
    },
)

# An amount over 16 digits can only come from a corrupt rate. It is staged as null, and the
# source checks report a warning.
_NET_AMOUNT_SQL = "l_extendedprice * (1 - l_discount)"
AMOUNT_OVERFLOW_SQL = (
    "greatest(abs(l_discount), abs(l_tax)) > 100 "
    f"AND greatest(abs({_NET_AMOUNT_SQL}), abs({_NET_AMOUNT_SQL} * (1 + l_tax))) >= 9999999999999999.995"
)
LINEITEMS = StagingModel(
    "stg_lineitems",
    schemas.LINEITEMS,
    "Order lines with net amounts and delivery delays, one row per source row.",
    {
        "order_id": "l_orderkey",
        "part_id": "l_partkey",
        "supplier_id": "l_suppkey",
        "line_number": "l_linenumber",
        "quantity": "l_quantity",
        "gross_amount": "l_extendedprice",
        "discount_rate": "l_discount",
        "tax_rate": "l_tax",
        "net_amount": (
            f"try_cast({_NET_AMOUNT_SQL} AS decimal(18,2))",
            "The amount after discount, rounded to cents.",
        ),
        "net_amount_with_tax": (
            f"try_cast({_NET_AMOUNT_SQL} * (1 + l_tax) AS decimal(18,2))",
            "The amount after discount and tax, rounded once to cents.",
        ),
        "return_flag": "l_returnflag",
        "line_status": "l_linestatus",
        "ship_date": "l_shipdate",
        "commit_date": "l_commitdate",
        "receipt_date": "l_receiptdate",
        "days_to_receive": (
            "datediff(l_receiptdate, l_shipdate)",
            "Days from shipping to delivery.",
        ),
        "days_late": (
            "datediff(l_receiptdate, l_commitdate)",
            "Days from the promised to the actual delivery; negative if early.",
        ),
        "ship_instructions": "l_shipinstruct",
        "ship_mode": "l_shipmode",
        "line_comment": "l_comment",
    },
)

CUSTOMERS = StagingModel(
    "stg_customers",
    schemas.CUSTOMERS,
    "Customer accounts, with or without orders.",
    {
        "customer_id": "c_custkey",
        "customer_name": "c_name",
        "customer_address": "c_address",
        "nation_id": "c_nationkey",
        "phone": "c_phone",
        "account_balance": "c_acctbal",
        "market_segment": "c_mktsegment",
        "customer_comment": "c_comment",
    },
)

PARTS = StagingModel(
    "stg_parts",
    schemas.PARTS,
    "The product catalogue.",
    {
        "part_id": "p_partkey",
        "part_name": "p_name",
        "manufacturer": "p_mfgr",
        "brand": "p_brand",
        "part_type": "p_type",
        "part_size": "p_size",
        "container_type": "p_container",
        "retail_price": "p_retailprice",
        "part_comment": "p_comment",
    },
)

SUPPLIERS = StagingModel(
    "stg_suppliers",
    schemas.SUPPLIERS,
    "Suppliers.",
    {
        "supplier_id": "s_suppkey",
        "supplier_name": "s_name",
        "supplier_address": "s_address",
        "nation_id": "s_nationkey",
        "phone": "s_phone",
        "account_balance": "s_acctbal",
        "supplier_comment": "s_comment",
    },
)

NATIONS = StagingModel(
    "stg_nations",
    schemas.NATIONS,
    "The fixed list of nations.",
    {
        "nation_id": "n_nationkey",
        "nation_name": "n_name",
        "region_id": "n_regionkey",
        "nation_comment": "n_comment",
    },
)

REGIONS = StagingModel(
    "stg_regions",
    schemas.REGIONS,
    "The fixed list of regions.",
    {
        "region_id": "r_regionkey",
        "region_name": "r_name",
        "region_comment": "r_comment",
    },
)

STAGING_MODELS = {
    model.name: model
    for model in (ORDERS, LINEITEMS, CUSTOMERS, PARTS, SUPPLIERS, NATIONS, REGIONS)
}


class Staging:
    """Staging models for one delivery. Each source is opened lazily, when its model is used."""

    def __init__(self, sources: Sources):
        self.sources = sources

    @classmethod
    def at(cls, spark: SparkSession, location: Sources | str) -> "Staging":
        """Create a staging layer over the raw tables at ``location``."""
        return cls(Sources.at(spark, location))

    def model(self, model: StagingModel) -> DataFrame:
        """Return the DataFrame for one staging model."""
        return self.sources.read(model.source).selectExpr(*model.expressions)

    def with_load_time(self, model: StagingModel) -> DataFrame:
        """Like :meth:`model`, plus the load timestamp column."""
        raw_df = self.sources.read_with_load_time(model.source)
        return raw_df.selectExpr(*model.expressions, schemas.LOAD_TIME)

    def with_load_day(self, model: StagingModel) -> DataFrame:
        """Like :meth:`with_load_time`, plus the load date, which may be a partition column."""
        raw_df = self.sources.read_with_load_day(model.source)
        return raw_df.selectExpr(
            *model.expressions, schemas.LOAD_TIME, schemas.LOAD_DATE
        )

    def models(
        self, names: Collection[str] = tuple(STAGING_MODELS)
    ) -> dict[str, DataFrame]:
        """Validate the given models' sources and return their DataFrames, keyed by model name."""
        self.sources.validate([STAGING_MODELS[name].source for name in names])
        return {name: self.model(STAGING_MODELS[name]) for name in names}

    @cached_property
    def order_keys(self) -> KeySkewProfile:
        """The key skew profile of the orders, shared by all joins in a run."""
        return KeySkewProfile(self.orders, "order_id", "customer_id")

    @property
    def orders(self) -> DataFrame:
        return self.model(ORDERS)

    @property
    def lineitems(self) -> DataFrame:
        return self.model(LINEITEMS)

    @property
    def customers(self) -> DataFrame:
        return self.model(CUSTOMERS)

    @property
    def parts(self) -> DataFrame:
        return self.model(PARTS)

    @property
    def suppliers(self) -> DataFrame:
        return self.model(SUPPLIERS)

    @property
    def nations(self) -> DataFrame:
        return self.model(NATIONS)

    @property
    def regions(self) -> DataFrame:
        return self.model(REGIONS)


def publish_staging(
    sources: Sources,
    warehouse: Warehouse,
    names: Collection[str] = tuple(STAGING_MODELS),
) -> None:
    """Validate the staging models' sources, then publish the models as views over raw tables."""
    models = [STAGING_MODELS[name] for name in names]
    sources.validate([model.source for model in models])
    run_concurrently(
        sources.spark, *[partial(model.publish, sources, warehouse) for model in models]
    )
