"""The grain and columns of each mart. Descriptions are persisted as table metadata."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.storage import Table, Warehouse, by_value, with_descriptions

_CUSTOMER_DESCRIPTIONS = {
    "customer_id": "The customer's account number.",
    "customer_name": "The customer's name; null if the account is unknown.",
    "market_segment": "The customer's market segment, as the source spells it.",
    "nation_name": "The customer's nation.",
    "region_name": "The region of the customer's nation.",
}
_BALANCE_DESCRIPTION = "The balance of the customer's account."
_TIER_DESCRIPTION = "By revenue: Platinum from 1,000,000, Gold from 500,000, Silver from 100,000, else Bronze."
_TOTAL_ORDERS_DESCRIPTION = "The number of the customer's order rows."
_LIFETIME_REVENUE_DESCRIPTION = "The sum of the stated totals of the customer's orders."
_LAST_ORDER_DATE_DESCRIPTION = "The day of the customer's latest order."


@dataclass(frozen=True)
class Mart:
    """Definition of an analyst-facing table. ``columns`` maps each column to its description.

    Rows with the same ``key`` are duplicates. ``revenue`` is the column summed for control totals.
    """

    name: str
    description: str
    columns: dict[str, str]
    key: tuple[str, ...]
    revenue: str
    partition_by: str | None = None

    @property
    def view(self) -> str:
        return f"marts.{self.name}"

    def select(self, df: DataFrame) -> DataFrame:
        """Select the mart's columns in order and attach their descriptions as metadata."""
        return with_descriptions(df, self.columns)

    def table(self, warehouse: Warehouse) -> Table:
        """Return the warehouse table that stores the mart."""
        partitioning = by_value(self.partition_by) if self.partition_by else None
        return warehouse.table(self.view, self.description, partitioning)


ORDER_MART = Mart(
    "mart_orders",
    "One row per order row of the source, for following volume, revenue and fulfilment.",
    {
        "order_id": "The order's number.",
        **_CUSTOMER_DESCRIPTIONS,
        "order_date": "The day on which the order was placed.",
        "order_month": "The first day of the order's month.",
        "order_quarter": "The first day of the order's quarter.",
        "order_year": "The order's year.",
        "order_status": "O for open, P for processing, F for fulfilled.",
        "order_priority": "Urgency, from 1-URGENT to 5-LOW.",
        "order_total_price": "The total that the order states.",
        "total_gross_amount": "The sum of its lines before discount and tax.",
        "total_net_amount": "The sum of its lines after discount.",
        "total_net_amount_with_tax": "The sum of its lines after discount and tax.",
        "line_item_count": "The number of its lines; null if it has none.",
        "returned_line_count": "How many of its lines were returned.",
        "late_delivery_count": "How many of its lines arrived after the promised day.",
        "return_rate": "The share of its lines that were returned; 0 without lines.",
        "days_to_first_shipment": "Days from the order to its first shipment.",
        "first_ship_date": "The day on which its first line was shipped.",
        "last_ship_date": "The latest day on which one of its lines was shipped.",
        "customer_account_balance": _BALANCE_DESCRIPTION,
    },
    key=("order_id",),
    revenue="order_total_price",
)

CUSTOMER_MART = Mart(
    "mart_customers",
    "One row per customer who has ordered, with lifetime value, habits and tier.",
    {
        **_CUSTOMER_DESCRIPTIONS,
        "customer_account_balance": _BALANCE_DESCRIPTION,
        "total_orders": _TOTAL_ORDERS_DESCRIPTION,
        "lifetime_revenue": _LIFETIME_REVENUE_DESCRIPTION,
        "avg_order_value": "The mean stated total of the customer's orders.",
        "first_order_date": "The day of the customer's first order.",
        "last_order_date": _LAST_ORDER_DATE_DESCRIPTION,
        "customer_tenure_days": "Days from the first to the latest order.",
        "total_line_items": "The number of lines in all orders; null if there is none.",
        "total_returned_lines": "How many of those lines were returned.",
        "total_late_deliveries": "How many of those lines arrived after the promised day.",
        "avg_return_rate": "The mean of the orders' return rates, each order weighing the same.",
        "avg_days_to_shipment": "The mean number of days from an order to its first shipment.",
        "open_orders": "The number of orders with status O.",
        "fulfilled_orders": "The number of orders with status F.",
        "customer_tier": _TIER_DESCRIPTION,
    },
    key=("customer_id",),
    revenue="lifetime_revenue",
)

RFM_MART = Mart(
    "mart_customers_rfm",
    "One row per customer who has ordered, scored against all others for marketing.",
    {
        **_CUSTOMER_DESCRIPTIONS,
        "customer_tier": _TIER_DESCRIPTION,
        "total_orders": _TOTAL_ORDERS_DESCRIPTION,
        "lifetime_revenue": _LIFETIME_REVENUE_DESCRIPTION,
        "last_order_date": _LAST_ORDER_DATE_DESCRIPTION,
        "days_since_last_order": "Days from the latest order to the day of the report.",
        "recency_score": "1 to 5; 5 is the fifth of customers who ordered most recently.",
        "frequency_score": "1 to 5; 5 is the fifth of customers with the most orders.",
        "monetary_score": "1 to 5; 5 is the fifth of customers with the most revenue.",
        "rfm_score": "The sum of the three scores, from 3 to 15.",
        "rfm_segment": (
            "Champions from a score of 13, Loyal Customers from 10, Potential Loyalists from 7, "
            "At Risk from 5, else Lost."
        ),
    },
    key=("customer_id",),
    revenue="lifetime_revenue",
)

REVENUE_MART = Mart(
    "mart_revenue_by_month",
    "One row per month, market segment, region and nation, for finance reporting.",
    {
        "order_month": "The first day of the month in which the orders were placed.",
        "order_year": "The year of that month.",
        "market_segment": "The customers' market segment.",
        "region_name": "The customers' region.",
        "nation_name": "The customers' nation.",
        "order_count": "The number of distinct orders.",
        "active_customers": "The number of distinct customers who placed them.",
        "gross_revenue": "The sum of the orders' stated totals.",
        "net_revenue": "The sum of their lines after discount.",
        "net_revenue_with_tax": "The sum of their lines after discount and tax.",
        "avg_order_value": "The mean stated total.",
        "total_line_items": "The number of their lines; null if there is none.",
        "total_returns": "How many of the lines were returned.",
        "overall_return_rate": "Returned lines over all lines. Above 0.05 it raises an alert.",
        "total_late_deliveries": "How many of the lines arrived after the promised day.",
        "late_delivery_rate": "Late lines over all lines. Above 0.10 it raises an alert.",
    },
    key=("order_month", "market_segment", "region_name", "nation_name"),
    revenue="gross_revenue",
    partition_by="order_year",
)

# Listed in dependency order, upstream marts first.
MARTS = {
    mart.name: mart for mart in (ORDER_MART, CUSTOMER_MART, RFM_MART, REVENUE_MART)
}
