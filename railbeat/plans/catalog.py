"""Job registry used by the CLI and tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_MODULES = (
    "feed",
    "headways",
    "reports",
    "requests",
    "maintenance",
    "streams",
    "learning",
)


def jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [import_module(f"{__package__}.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default parameters, if one exists."""
    module_name = f"{job.__module__}_sql"
    return (
        getattr(import_module(module_name), job.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )
