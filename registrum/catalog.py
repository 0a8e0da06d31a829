"""Discover the library's jobs and the reference SQL that validates them."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from registrum import plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions in ``plans`` and ``streaming``, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(get_module_jobs(module))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public ``(spark, data_dir)`` functions, by name."""
    return dict(inspect.getmembers(module, _is_job))


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the register's table names, if it has one."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
