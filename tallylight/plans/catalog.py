"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallylight.plans import (
    audits,
    deletes,
    discovery,
    estimates,
    graphs,
    loading,
    models,
    reports,
    snapshots,
    streams,
    writes,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        snapshots,
        discovery,
        writes,
        deletes,
        audits,
        reports,
        streams,
        graphs,
        estimates,
        models,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
