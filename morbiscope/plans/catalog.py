"""Registry of jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from morbiscope.plans import (
    audit_trail,
    cohorts,
    graphs,
    ingest,
    models,
    population,
    quality,
    scores,
    storage,
    streams,
    timelines,
)

JOB_MODULES = (
    scores,
    audit_trail,
    quality,
    ingest,
    storage,
    timelines,
    population,
    cohorts,
    graphs,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
