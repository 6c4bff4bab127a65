"""Schema contracts for the sources. Jobs read these columns and ignore any others."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql.types import StructType

LOAD_TIME = "loaded_at"
# Date part of the load time; an optional partition column for large tables.
LOAD_DATE = "load_date"


@dataclass(frozen=True)
class Source:
    """A source definition: its business ``name``, raw ``table`` name and ``columns`` as DDL."""

    name: str
    table: str
    columns: str
    description: str = ""

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def describe(self, column: str) -> str:
        """Return the column's description from its DDL comment."""
        return self.schema[column].metadata["comment"]


REGIONS = Source(
    "region",
    "raw_regions",
    """
    r_regionkey bigint COMMENT "The region's number.",
    r_name string COMMENT "The region's name.",
    r_comment string COMMENT "Free text on the region."
    """,
    "The fixed list of regions.",
)
NATIONS = Source(
    "nation",
    "raw_nations",
    """
    n_nationkey bigint COMMENT "The nation's number.",
    n_name string COMMENT "The nation's name.",
    n_regionkey bigint COMMENT "The region that it lies in.",
    n_comment string COMMENT "Free text on the nation."
    """,
    "The fixed list of nations.",
)
CUSTOMERS = Source(
    "customer",
    "raw_customers",
    """
    c_custkey bigint COMMENT "The account's number.",
    c_name string COMMENT "The customer's name. Personal data.",
    c_address string COMMENT "The postal address. Personal data.",
    c_nationkey bigint COMMENT "The customer's nation.",
    c_phone string COMMENT "The phone number as entered. Personal data.",
    c_acctbal decimal(12,2) COMMENT "The account's balance, which may be negative.",
    c_mktsegment string
        COMMENT "The market: AUTOMOBILE, BUILDING, FURNITURE, MACHINERY or HOUSEHOLD.",
    c_comment string COMMENT "Free text on the account."
    """,
    "One row per customer account.",
)
PARTS = Source(
    "part",
    "raw_products",
    """
    p_partkey bigint COMMENT "The product's number.",
    p_name string COMMENT "The product's name.",
    p_mfgr string COMMENT "Who makes the product.",
    p_brand string COMMENT "The brand that it is sold under.",
    p_type string COMMENT "The kind of product.",
    p_size int COMMENT "The product's size.",
    p_container string COMMENT "How it is packed.",
    p_retailprice decimal(12,2) COMMENT "The list price of one unit.",
    p_comment string COMMENT "Free text on the product."
    """,
    "One row per product.",
)
SUPPLIERS = Source(
    "supplier",
    "raw_suppliers",
    """
    s_suppkey bigint COMMENT "The supplier's number.",
    s_name string COMMENT "The supplier's name.",
    s_address string COMMENT "The postal address.",
    s_nationkey bigint COMMENT "The supplier's nation.",
    s_phone string COMMENT "The phone number as entered.",
    s_acctbal decimal(12,2) COMMENT "The balance of the supplier's account.",
    s_comment string COMMENT "Free text on the supplier."
    """,
    "One row per supplier.",
)
ORDERS = Source(
    "orders",
    "raw_orders",
    """
    o_orderkey bigint COMMENT "The order's number.",
    o_custkey bigint COMMENT "The customer who placed the order.",
    o_orderstatus string COMMENT "O for open, P for processing, F for fulfilled.",
    o_totalprice decimal(12,2) COMMENT "The total that the order states.",
    o_orderdate date COMMENT "The day on which the order was placed.",
    o_orderpriority string COMMENT "Urgency, from 1-URGENT to 5-LOW.",
    o_clerk string COMMENT "The desk that took the order.",
    o_shippriority int COMMENT "The order's precedence in shipping.",
    o_comment string COMMENT "Free text on the order."
    """,
    "Each order in its present state. One that was loaded twice has two rows.",
)
LINEITEMS = Source(
    "lineitem",
    "raw_lineitems",
    """
    l_orderkey bigint COMMENT "The order that the line belongs to.",
    l_partkey bigint COMMENT "The product ordered.",
    l_suppkey bigint COMMENT "The supplier who delivers the line.",
    l_linenumber bigint COMMENT "The line's position in its order.",
    l_quantity decimal(12,2) COMMENT "Units ordered.",
    l_extendedprice decimal(12,2) COMMENT "The line's amount before discount and tax.",
    l_discount decimal(12,2) COMMENT "The discount as a fraction; 0.05 is 5%.",
    l_tax decimal(12,2) COMMENT "The tax as a fraction of the net amount.",
    l_returnflag string COMMENT "R for returned, A for accepted, N for not returned.",
    l_linestatus string COMMENT "O for open, F for fulfilled.",
    l_shipdate date COMMENT "The day of shipping; null until then.",
    l_commitdate date COMMENT "The promised day of delivery.",
    l_receiptdate date COMMENT "The day of delivery; null until then.",
    l_shipinstruct string COMMENT "Instructions for the carrier.",
    l_shipmode string COMMENT "The means of transport.",
    l_comment string COMMENT "Free text on the line."
    """,
    "The lines of the orders, with their copies and later corrections.",
)

STAGED_SOURCES = (ORDERS, LINEITEMS, CUSTOMERS, PARTS, SUPPLIERS, NATIONS, REGIONS)
# Nations and regions are static lookup tables; the other sources have a load time column.
LOADED_SOURCES = (ORDERS, LINEITEMS, CUSTOMERS, PARTS, SUPPLIERS)

_ORDER_STATE_DDL = "o_orderstatus string, o_totalprice decimal(12,2), o_orderdate date, o_orderpriority string"
ORDER_EXTRACTS = Source(
    "daily order extracts",
    "order_extracts",
    f"o_orderkey bigint, o_custkey bigint, {_ORDER_STATE_DDL}, extracted_at timestamp_ntz",
)
ORDER_CHANGES = Source(
    "order change log",
    "order_cdc",
    f"""change_id bigint, o_orderkey bigint, o_custkey bigint, op string, changed_at timestamp_ntz,
    old_row struct<{_ORDER_STATE_DDL}>, new_row struct<{_ORDER_STATE_DDL}>, received_at timestamp_ntz""",
)
ORDER_EVENTS = Source(
    "order and photo events",
    "order_events",
    """event_id bigint, event_type string, event_ts timestamp_ntz, order_id bigint,
    customer_id bigint, amount decimal(12,2), payload string, received_at timestamp_ntz""",
)
ORDER_UPLOADS = Source(
    "uploaded order files",
    "order_uploads",
    """upload_id bigint, file_name string, customer_id bigint, uploaded_at timestamp_ntz,
    content string""",
)
CUSTOMER_PULLS = Source(
    "customer contact changes",
    "customer_pulls",
    "pull_id bigint, c_custkey bigint, pulled_at timestamp_ntz, payload string",
)
