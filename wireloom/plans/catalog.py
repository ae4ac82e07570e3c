"""Registry of predefined queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wireloom.plans import (
    detection,
    evaluation,
    ingest,
    layers,
    learning,
    profiling,
    sessions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingest,
        layers,
        sessions,
        detection,
        profiling,
        learning,
        evaluation,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
