"""Registry of runnable jobs.

A job is a function ``(spark, data_dir, **options) -> DataFrame``. ``data_dir`` is a warehouse or a
folder of ``<table>.parquet`` files. Jobs that write take a ``target`` location; without one they
write to scratch space, which makes them a dry run.
"""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
J = TypeVar("J", bound=Job)

JOB_PACKAGES = (
    "analytics",
    "feed",
    "matching",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: J) -> J:
    """Register a function as a CLI job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in JOB_PACKAGES:
        for module in pkgutil.iter_modules([str(Path(__file__).parent / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_JOBS.items()))
