"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "collection",
    "sources",
    "enrichment",
    "cleaning",
    "warehouse",
    "profiling",
    "insights",
    "streaming",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module by name. Each takes a session and an input directory."""
    return {
        name: function
        for module in (
            import_module(f"tradeshelf.{package}.queries") for package in JOB_PACKAGES
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def accepts_output_dir(job: Callable[..., DataFrame]) -> bool:
    """Return whether the job accepts an ``output_dir`` to persist its output to and resume from."""
    return "output_dir" in inspect.signature(job).parameters
