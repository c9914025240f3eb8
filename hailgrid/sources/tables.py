"""Batch and streaming I/O for Parquet tables. Writes are safe to retry and never delete or overwrite a file."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from hailgrid.schemas import FEEDS
from hailgrid.workspace import Folder

_SUCCESS_MARKER = "_SUCCESS"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def file_stream(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Create a file stream reader that processes the oldest files first, up to ``max_files`` per micro-batch."""
    # By default Spark silently skips files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    return (
        file_stream(spark, max_files).schema(schema).parquet(path).select(*schema.names)
    )


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read ``<data_dir>/<feed>.parquet`` using its schema from ``schemas.FEEDS``."""
    return read_table(spark, feed_path(data_dir, feed), FEEDS[feed])


def _list_runs(output: Folder) -> list[str]:
    return [
        name for name in output.names("run-") if name.removeprefix("run-").isdecimal()
    ]


@contextmanager
def new_run(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new run directory, ``<output>/run-<n>``, for a batch job's tables.

    The tables are published atomically when the ``with`` block exits without an error. Until then
    ``read_results`` returns the previous tables. Old runs stay in place for a retention policy to remove.
    """
    run_numbers = [
        int(name.removeprefix("run-")) for name in _list_runs(Folder(spark, output))
    ]
    run_dir = f"{output}/run-{max(run_numbers, default=0) + 1:06}"
    yield run_dir
    Folder(spark, run_dir).write_text(_SUCCESS_MARKER, "")


def read_results(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read the table ``name`` from the latest successful run under ``output`` that contains it."""
    folder = Folder(spark, output)
    for run in reversed(_list_runs(folder)):
        if f"{run}/{_SUCCESS_MARKER}" in folder and f"{run}/{name}" in folder:
            return spark.read.parquet(f"{output}/{run}/{name}")
    raise FileNotFoundError(f"no complete run under {output} has a table {name}")


def write_results(
    df: DataFrame, run_dir: str, name: str, *partition_by: str
) -> DataFrame:
    """Write the new table ``<run_dir>/<name>`` and read it back."""
    spark, path = df.sparkSession, f"{run_dir}/{name}"
    df.write.partitionBy(*partition_by).parquet(path)
    if partition_by and not Folder(spark, path).names(f"{partition_by[0]}="):
        # An empty partitioned table has no data files, so write an empty one for readers to get the schema from.
        df.filter(lit(False)).write.mode("append").parquet(path)
    return read_table(spark, path, df.schema)


def replace_results(
    df: DataFrame, output: str, name: str, *partition_by: str
) -> DataFrame:
    """Publish a single table by calling ``write_results`` in its own ``new_run``."""
    with new_run(df.sparkSession, output) as run_dir:
        return write_results(df, run_dir, name, *partition_by)


def write_batch(
    df: DataFrame, table: str, batch_id: int, format: str = "parquet"
) -> DataFrame:
    """Write a micro-batch to the table's ``batch=<id>`` directory and read it back.

    The batch is committed atomically by renaming a staging directory. Replaying a committed batch writes nothing.
    """
    folder = Folder(df.sparkSession, table)
    batch_dir = f"batch={batch_id}"
    staging_dir = f"_pending-{uuid.uuid4().hex}"
    if batch_dir in folder:
        # Stateful operators commit their state only if their output is fully consumed.
        df.write.format("noop").mode("append").save()
    else:
        df.write.format(format).save(f"{table}/{staging_dir}")
        folder.rename(staging_dir, batch_dir)
    return (
        df.sparkSession.read.schema(df.schema)
        .format(format)
        .load(f"{table}/{batch_dir}")
    )


def table_sink(df: DataFrame, table: str, *partition_by: str) -> DataStreamWriter:
    """Create a stream writer that appends to a Parquet table with exactly-once semantics."""
    return (
        df.writeStream.format("parquet")
        .option("path", table)
        .partitionBy(*partition_by)
    )


def with_outcome(df: DataFrame, is_valid: Column, raw_col: str) -> DataFrame:
    """Add ``outcome`` ("accepted" or "quarantined") and null out ``raw_col`` on accepted rows.

    Partitioning by outcome lets a job write accepted and quarantined rows in one pass and one commit.
    """
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    return df.withColumns({"outcome": outcome, raw_col: when(~is_valid, col(raw_col))})


def filter_accepted(df: DataFrame) -> DataFrame:
    return df.filter(col("outcome") == "accepted")


def filter_quarantined(df: DataFrame) -> DataFrame:
    return df.filter(col("outcome") == "quarantined")


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed into ``df``, where each would repeat an expensive parse."""
    return df.select(inline(array(struct(*df.columns))))
