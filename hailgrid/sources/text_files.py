"""Batch and streaming readers for directories of plain or compressed text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode, when

from hailgrid.sources.tables import file_stream


def _lines_with_file_name(df: DataFrame, repartition: bool) -> DataFrame:
    # Spark percent-encodes file names but leaves plus signs unescaped.
    encoded = col("_metadata.file_name")
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    lines = df.select(
        when(encoded.contains("%"), decoded).otherwise(encoded), "value"
    ).toDF("file_name", "line")
    return (
        lines.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        if repartition
        else lines
    )


def read_lines(
    spark: SparkSession, folder: str, repartition: bool = False
) -> DataFrame:
    """Read each ``line`` with its ``file_name``. Lines are terminated by LF, CRLF or CR.

    Gzip files are not splittable, so each is read by a single task. When there are fewer such files than cores,
    ``repartition`` increases downstream parallelism at the cost of a shuffle.
    """
    return _lines_with_file_name(spark.read.text(folder), repartition)


def stream_lines(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    repartition: bool = False,
) -> DataFrame:
    """Stream text files as they arrive, with the same output as ``read_lines``."""
    return _lines_with_file_name(
        file_stream(spark, max_files).text(folder), repartition
    )
