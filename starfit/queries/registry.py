"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starfit.queries import (
    basics,
    effects,
    loading,
    profiles,
    scoring,
    splits,
    streams,
)

QUERY_MODULES = (loading, profiles, basics, splits, effects, scoring, streams)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
