"""Run parametrised test cases concurrently, since small Spark jobs spend most of their time waiting."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def submit_selected_cases(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call `run_case` once per distinct `job` parameter of the selected tests that use the calling fixture."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {job: pool.submit(run_case, job) for job in dict.fromkeys(jobs)}
