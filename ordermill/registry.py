"""Registry of built-in queries by name, for the CLI and for callers that run every query."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ordermill.history import queries as history
from ordermill.ingest import queries as ingest
from ordermill.models import queries as models
from ordermill.plans import queries as plans
from ordermill.predictions import queries as predictions
from ordermill.quality import queries as quality
from ordermill.reports import queries as reports
from ordermill.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        models,
        history,
        quality,
        reports,
        ingest,
        streaming,
        predictions,
        plans,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
