"""Helpers for running jobs by name and loading their SQL definitions."""

import inspect
import uuid
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cratebook.definitions import load_sql_definition
from cratebook.jobs import JOBS

# The two excluded jobs read a directory of deliveries or reports; all other jobs read the raw layer.
LAKE_JOBS = [
    name for name in JOBS if name not in ("load_order_deliveries", "declare_marts")
]
PACKAGES = {name: job.__module__.split(".")[1] for name, job in JOBS.items()}
SQL_DEFINITIONS = {
    name: load_sql_definition(package, name)
    for name, package in PACKAGES.items()
    if files("cratebook").joinpath(package, "sql", f"{name}.sql").is_file()
} | {"stream_orders_report": load_sql_definition("marts", "orders_report")}


def run_job(name: str, spark: SparkSession, lake: str, **options: object) -> DataFrame:
    """Run a job by name, defaulting to a unique schema if it publishes tables."""
    if "schema" in inspect.signature(JOBS[name]).parameters:
        options.setdefault("schema", f"mart_{uuid.uuid4().hex}")
    return JOBS[name](spark, lake, **options)
