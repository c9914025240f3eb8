"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailgrid.queries import feeds, fleet, nearest, places, rides, travel_time
from hailgrid.sources.tables import replace_results

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (rides, places, nearest, travel_time, fleet, feeds)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def write_report(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Run a built-in report. Writes a table named after the report."""
    if name not in REPORTS:
        raise ValueError(f"there is no report {name}; choose from {', '.join(REPORTS)}")
    return replace_results(REPORTS[name](spark, data_dir), output, name)
