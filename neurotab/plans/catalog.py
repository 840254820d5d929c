"""Registry of the built-in analyses, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from neurotab.plans import (
    components,
    live,
    logistic,
    map_fits,
    map_reports,
    network_fits,
    network_reports,
    preparation,
    profiles,
    sampling,
)

MODULES = (
    preparation,
    sampling,
    profiles,
    components,
    logistic,
    network_fits,
    network_reports,
    map_fits,
    map_reports,
    live,
)


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `MODULES`, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
