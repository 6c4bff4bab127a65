"""Run slow test cases concurrently, since a single case leaves most cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

THREADS = 5


@contextmanager
def side_by_side(
    session: pytest.Session, fixture: str, run: Callable
) -> Iterator[Callable]:
    """Submit ``run`` to a thread pool with the parameters of each selected test using ``fixture``.

    Yield a function that takes a test's parameters, waits for that run and returns its result.
    """
    test_items = [item for item in session.items if fixture in item.fixturenames]
    cases = dict.fromkeys(
        frozenset(item.callspec.params.items()) for item in test_items
    )
    pool = ThreadPoolExecutor(THREADS)
    futures = {case: pool.submit(run, **dict(case)) for case in cases}
    try:
        yield lambda **parameters: futures[frozenset(parameters.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)
