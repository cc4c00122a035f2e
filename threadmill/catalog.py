"""Registry of built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threadmill.analytics import queries as analytics
from threadmill.graph import queries as graph
from threadmill.learning import queries as learning
from threadmill.operators import queries as operators
from threadmill.plans import queries as plans
from threadmill.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (plans, operators, analytics, streaming, graph, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
