"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    "plans.quote_feed",
    "plans.indicator_feed",
    "plans.downloads",
    "plans.panels",
    "plans.history",
    "plans.gaps",
    "plans.checks",
    "plans.exports",
    "plans.features",
    "plans.following",
    "plans.training",
    "plans.evaluation",
    "plans.analysis",
    "plans.forecasts",
    "plans.linear",
    "plans.stages",
    "streaming.prices",
    "streaming.indicators",
    "streaming.alerts",
    "streaming.features",
    "streaming.answers",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs defined in the job modules, keyed by name.

    A job is a public function that takes ``(spark, data_dir, ...)`` and returns a DataFrame.
    """
    modules = (import_module(f"troycast.{name}") for name in _JOB_MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member) and member.__module__ == module.__name__
    }


def writes_output(job: Job) -> bool:
    """Return whether the job takes an ``out_dir``, meaning it writes its own output tables."""
    return "out_dir" in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == "DataFrame"
