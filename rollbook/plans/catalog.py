"""The list of jobs, and the SQL that states their results."""

import importlib
import pkgutil
import re
import sys
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.sql_transforms import register_sql_transforms

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}
_PLANS_DIR = Path(__file__).parent


def job(function: Job) -> Job:
    """Offer a function as a job on the command line, under its own name. Filter texts may call named transforms."""

    @wraps(function)
    def run(spark: SparkSession, data_dir: str, **options) -> DataFrame:
        if options:
            register_sql_transforms(spark)
        return function(spark, data_dir, **options)

    _JOBS[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job, by name."""
    for module in pkgutil.walk_packages([str(_PLANS_DIR)], prefix=f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_expected_sql(function: Job) -> str | None:
    """DuckDB SQL for a job's result under its default options, or None if it has none.

    ``${domain/name}`` in a statement stands for the shared subquery in that file.
    """
    path = Path(sys.modules[function.__module__].__file__).with_name(
        f"{function.__name__}.sql"
    )
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    return re.sub(
        r"\$\{([\w/]+)\}",
        lambda name: f"(\n{_expand_sql_template(_PLANS_DIR / f'{name[1]}.sql')})",
        path.read_text(),
    )
