"""Jobs: the functions that take a session and folders, and that the command line offers."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from swipewatch import plans, streaming

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Mark a function as a job. It is returned unchanged."""
    _JOBS[function.__name__] = function
    return function


def find_jobs() -> dict[str, Job]:
    """Every batch and streaming job by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
