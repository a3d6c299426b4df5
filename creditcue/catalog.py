"""Registry of jobs and their reference SQL statements."""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from creditcue.jobs import (
    age_bins,
    cleaning,
    clicks,
    datasets,
    encoders,
    evaluation,
    experiments,
    history,
    ingestion,
    maintenance,
    models,
    products,
    screening,
    validation,
)
from creditcue.streaming import jobs as streams

# Listed in pipeline order.
JOB_MODULES = (
    ingestion,
    validation,
    cleaning,
    maintenance,
    age_bins,
    encoders,
    clicks,
    history,
    products,
    screening,
    datasets,
    models,
    experiments,
    evaluation,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return reference DuckDB SQL by job name. It assumes default parameters and table views."""
    return {
        sql_file.name.removesuffix(".sql"): sql_file.read_text(encoding="utf-8")
        for package in ("creditcue.jobs", "creditcue.streaming")
        for sql_file in sorted(files(package).joinpath("sql").iterdir(), key=str)
    }
