"""Run the Spark jobs of parametrized tests concurrently.

A job on a few rows is dominated by single-threaded query planning, so several can share a session.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_THREADS = 6


@contextmanager
def started_early(
    request: pytest.FixtureRequest, work: Callable, *parameters: str
) -> Iterator[dict[tuple, Future]]:
    """Submit `work` once per distinct combination of `parameters` in the module's selected tests."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    keys = dict.fromkeys(
        tuple(case[name] for name in parameters)
        for case in cases
        if set(parameters) <= set(case)
    )
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {key: pool.submit(work, *key) for key in keys}
    finally:
        pool.shutdown(cancel_futures=True)
