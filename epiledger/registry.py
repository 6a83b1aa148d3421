"""Registry of built-in queries, looked up by name from the CLI."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

SUBJECTS = (
    "plans.intake",
    "plans.loads",
    "plans.reports",
    "plans.quality",
    "plans.outbreaks",
    "plans.vaccination",
    "plans.findings",
    "plans.models",
    "streaming",
)


def get_subject_queries(subject: str) -> dict[str, Query]:
    """Return the public functions of a subject's ``queries`` module, in definition order."""
    module = importlib.import_module(f"epiledger.{subject}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries of all subjects, keyed by name."""
    return {
        name: query
        for subject in SUBJECTS
        for name, query in get_subject_queries(subject).items()
    }
