"""Registry of named plans. Each takes a SparkSession and a data directory and returns a DataFrame.

Plans that write data also accept ``output``, which defaults to a temporary directory that lasts for
the session. For plans that can be expressed in SQL, ``sql/`` contains the equivalent query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "ingestion",
    "features",
    "engagement",
    "records",
    "training",
    "scoring",
    "evaluation",
    "monitoring",
    "streams",
)


def get_topic_plans(topic: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the plans defined in a topic's module, keyed by name."""
    module = import_module(f"{__name__}.{topic}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plans of all topics, keyed by name."""
    return {
        name: plan for topic in TOPICS for name, plan in get_topic_plans(topic).items()
    }
