"""Job registry. A job is a function ``(spark, data_dir, ...)`` that returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "blotter.plans.warehouse.jobs",
    "blotter.plans.quality.jobs",
    "blotter.plans.maintenance.jobs",
    "blotter.plans.reporting.jobs",
    "blotter.plans.analysis.jobs",
    "blotter.plans.learning.jobs",
    "blotter.streaming.jobs",
)


def discover_jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
