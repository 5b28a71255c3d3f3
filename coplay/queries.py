"""Registry of queries by name. Each query takes a SparkSession and the input data directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coplay import models, streaming
from coplay.plans import estimates, graph, loads, ranking, targeting

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: getattr(package, name)
    for package in (ranking, targeting, loads, graph, estimates, streaming, models)
    for name in package.__all__
}
