"""Registry of the predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlift.queries import (
    cohorts,
    experiment,
    ingest,
    joins,
    models,
    orders,
    quality,
    spend,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (ingest, quality, joins, orders, spend, cohorts, experiment, models, streams)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
