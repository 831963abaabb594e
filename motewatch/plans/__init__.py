"""Ready-to-run jobs over the archived tables.

Every job takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to scratch space in the shared directory.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_GROUPS = (
    "ingestion",
    "parsing",
    "application",
    "monitors",
    "storage",
    "upkeep",
    "reports",
    "feed_quality",
    "air_quality",
    "sensor_health",
    "geography",
    "learning",
)


def get_group_jobs(group: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a group's jobs (the public functions defined in its module), keyed by name."""
    module = importlib.import_module(f"{__name__}.{group}")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job for group in JOB_GROUPS for name, job in get_group_jobs(group).items()
    }
