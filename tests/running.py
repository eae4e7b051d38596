"""Run test queries concurrently, since a query on small tables uses only one core."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run`` with the ``name`` parameter of each selected test that uses the fixture, and wait for all calls."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name) for name in dict.fromkeys(names)}
