"""Job registry that maps names to the public functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.plans import (
    analysis,
    audits,
    end_to_end,
    enrichment,
    estimates,
    evaluation,
    loading,
    modelling,
    publishing,
    raters,
    recommending,
    similarity,
    upkeep,
)
from tastemill.streaming import dashboards, ratings, recommendations, rollover

Job = Callable[..., DataFrame]

_MODULES = (
    loading,
    upkeep,
    analysis,
    audits,
    raters,
    estimates,
    modelling,
    evaluation,
    similarity,
    recommending,
    enrichment,
    publishing,
    end_to_end,
    ratings,
    dashboards,
    recommendations,
    rollover,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
