"""Factories for valid, synthetic source rows. Tests override only the fields they exercise."""

from datetime import date, datetime
from decimal import Decimal

from ordermill.sources import schemas
from ordermill.sources.schemas import Source

DEFAULT_LOAD_TIME = datetime(2025, 6, 30, 12)
CSV_HEADER = "o_orderkey,o_custkey,o_orderstatus,o_totalprice,o_orderdate"


def amount(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def run(day: int, hour: int = 6) -> datetime:
    """Return the timestamp of the daily run on the given day of June 2025."""
    return datetime(2025, 6, day, hour)


def region(key: int, name: str | None = "NORTH") -> dict:
    return {"r_regionkey": key, "r_name": name}


def nation(key: int, region_key: int | None = 0, name: str | None = "NORLAND") -> dict:
    return {"n_nationkey": key, "n_name": name, "n_regionkey": region_key}


def customer(key: int, **other) -> dict:
    return {
        "c_custkey": key,
        "c_name": f"Studio {key}",
        "c_nationkey": 0,
        "c_mktsegment": "BUILDING",
        "loaded_at": DEFAULT_LOAD_TIME,
        **other,
    }


def product(key: int, price: object = 10, **other) -> dict:
    return {
        "p_partkey": key,
        "p_retailprice": amount(price),
        "loaded_at": DEFAULT_LOAD_TIME,
        **other,
    }


def supplier(key: int, **other) -> dict:
    return {"s_suppkey": key, "s_nationkey": 0, "loaded_at": DEFAULT_LOAD_TIME, **other}


def state(
    status: str | None = "O",
    price: object = 100,
    day: date | None = date(2025, 5, 20),
    priority: str | None = "3-MEDIUM",
) -> dict:
    return {
        "o_orderstatus": status,
        "o_totalprice": amount(price),
        "o_orderdate": day,
        "o_orderpriority": priority,
    }


def order(
    key: int, by: int | None = 1, loaded_at: datetime = DEFAULT_LOAD_TIME, **of_state
) -> dict:
    return {
        "o_orderkey": key,
        "o_custkey": by,
        **state(**of_state),
        "loaded_at": loaded_at,
    }


def line(
    order_key: int, gross: object = 100, discount: object = 0, tax: object = 0, **other
) -> dict:
    return {
        "l_orderkey": order_key,
        "l_partkey": 1,
        "l_suppkey": 1,
        "l_linenumber": 1,
        "l_quantity": amount(1),
        "l_extendedprice": amount(gross),
        "l_discount": amount(discount),
        "l_tax": amount(tax),
        "l_returnflag": "N",
        "loaded_at": DEFAULT_LOAD_TIME,
        **other,
    }


def extract(key: int, at: datetime, by: int | None = 1, **of_state) -> dict:
    return {"o_orderkey": key, "o_custkey": by, **state(**of_state), "extracted_at": at}


def change(record_id: int, key: int, at: datetime, op: str = "u", **of_state) -> dict:
    return {
        "change_id": record_id,
        "o_orderkey": key,
        "o_custkey": 1,
        "op": op,
        "changed_at": at,
        "new_row": None if op == "d" else state(**of_state),
        "received_at": at,
    }


def event(record_id: int, event_type: str | None, at: datetime | None, **other) -> dict:
    return {
        "event_id": record_id,
        "event_type": event_type,
        "event_ts": at,
        "customer_id": 1,
        "received_at": at or DEFAULT_LOAD_TIME,
        **other,
    }


def upload(
    record_id: int, content: str | None, at: datetime = DEFAULT_LOAD_TIME
) -> dict:
    return {
        "upload_id": record_id,
        "file_name": "orders.csv",
        "uploaded_at": at,
        "content": content,
    }


def pull(record_id: int, key: int | None, payload: str | None, at: datetime) -> dict:
    return {"pull_id": record_id, "c_custkey": key, "pulled_at": at, "payload": payload}


def make_valid_tables() -> dict[Source, list[dict]]:
    """Return a minimal set of source tables that passes every data quality check."""
    return {
        schemas.REGIONS: [region(0)],
        schemas.NATIONS: [nation(0)],
        schemas.CUSTOMERS: [customer(1), customer(2)],
        schemas.PARTS: [product(1)],
        schemas.SUPPLIERS: [supplier(1)],
        schemas.ORDERS: [order(1), order(2, by=2, price=250)],
        schemas.LINEITEMS: [line(1), line(2, 250)],
        schemas.ORDER_EXTRACTS: [extract(1, run(29)), extract(1, run(30), status="F")],
    }
