"""Storage layer that persists results between runs."""

from ordermill.storage.layouts import by_key_range, by_period, by_value
from ordermill.storage.runs import pending_runs, run_sizes
from ordermill.storage.table import Table
from ordermill.storage.warehouse import Warehouse, with_descriptions

__all__ = [
    "Table",
    "Warehouse",
    "by_key_range",
    "by_period",
    "by_value",
    "pending_runs",
    "run_sizes",
    "with_descriptions",
]
