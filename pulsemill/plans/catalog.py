"""Catalog of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsemill.plans import (
    engagement,
    estimates,
    experiments,
    forecasts,
    ingestion,
    models,
    monitoring,
    reports,
    resampling,
    slices,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingestion,
    slices,
    engagement,
    reports,
    estimates,
    experiments,
    resampling,
    models,
    monitoring,
    forecasts,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions with signature ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
