"""The list of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

JOB_PACKAGES = ("tillroll.plans", "tillroll.streaming")
_jobs: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Mark a function of a session and an input folder as an entry point. The function itself is unchanged."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Every job by name, grouped by the module that defines it."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items(), key=lambda entry: entry[1].__module__))
