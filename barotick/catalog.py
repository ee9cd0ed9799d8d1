"""Registry of runnable jobs and their reference SQL queries.

A job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that runs one part of the library
on a directory of landing tables. Most jobs have a ``sql/<job>.sql`` file next to their module: a simple,
single-node reference implementation in DuckDB SQL that the tests compare the job's output against.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("barotick.plans", "barotick.streaming", "barotick.models")
_NEEDS_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a job under its function name."""
    _job_registry[function.__name__] = function
    return function


def get_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def find_sql_files() -> dict[str, Path]:
    """Return the paths of the library's SQL files, keyed by query name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_standalone_sql(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``.

    Dependencies on its ``-- needs:`` line are prepended as CTEs. Use ``file as alias`` to alias a dependency.
    """
    sql_files = find_sql_files()
    ctes: dict[str, str] = {}

    def add_cte(dependency: str) -> None:
        query_name, _, alias = dependency.partition(" as ")
        sql = sql_files[query_name].read_text(encoding="utf-8")
        for line in _NEEDS_PATTERN.findall(sql):
            for upstream in line.split(", "):
                add_cte(upstream)
        ctes.setdefault(dependency, f"{alias or query_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
