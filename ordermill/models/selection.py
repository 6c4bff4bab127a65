"""Select models by name or by layer."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from ordermill.models.build import read_marts
from ordermill.models.catalog import MARTS
from ordermill.models.staging import STAGING_MODELS, Staging
from ordermill.storage import Warehouse

LAYERS = {"staging": tuple(STAGING_MODELS), "marts": tuple(MARTS)}
MODELS = (*STAGING_MODELS, *MARTS)


def select_models(selectors: Iterable[str] = LAYERS) -> list[str]:
    """Resolve model and layer names to a list of models in dependency order."""
    selected = {model for name in selectors for model in LAYERS.get(name, [name])}
    if unknown := selected - set(MODELS):
        raise ValueError(f"Neither a layer nor a model: {', '.join(sorted(unknown))}")
    return [model for model in MODELS if model in selected]


def read_models(
    staging: Staging, warehouse: Warehouse, model_names: Collection[str]
) -> dict[str, DataFrame]:
    """Read the named models: staging models from the sources and marts from the warehouse."""
    staging_models = staging.models(
        [name for name in model_names if name in STAGING_MODELS]
    )
    return staging_models | read_marts(
        warehouse, [name for name in model_names if name in MARTS]
    )
