"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starwright.plans import (
    analytics,
    audit,
    changes,
    cleaning,
    exchange,
    quality,
    synth,
    warehouse,
)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in (
            warehouse,
            exchange,
            changes,
            analytics,
            quality,
            audit,
            cleaning,
            synth,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
