"""Discovery and dispatch of this package's named queries."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.plans import (
    activity,
    anomalies,
    baskets,
    customers,
    estimates,
    funnel,
    landing,
    layers,
    predictions,
    prices,
    products,
    profiling,
    questions,
    sessions,
    steps,
    storage,
)

# Analyses are safe for anyone to run. Some of the other queries overwrite tables in the serving database.
ANALYSIS_MODULES = (
    activity,
    anomalies,
    baskets,
    customers,
    estimates,
    funnel,
    predictions,
    prices,
    products,
    profiling,
    sessions,
)
QUERY_MODULES = (*ANALYSIS_MODULES, landing, layers, questions, steps, storage)


def discover_queries(
    modules: Iterable[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, query_date: date | None = None
) -> DataFrame:
    """Run an analysis by name, overriding its default date with ``query_date`` if given."""
    query = discover_queries(ANALYSIS_MODULES)[name]
    if query_date is None:
        return query(spark, data_dir)
    if len(_parameter_names(query)) < 3:
        raise ValueError(f"The query {name} takes no date.")
    return query(spark, data_dir, query_date)


def _parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
