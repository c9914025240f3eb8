"""Ride files: gzip text with one event per line, as nine comma-separated fields without quoting or padding.

    ride_id,taxi_id,START|END,start_time,end_time,start_lon,start_lat,end_lon,end_lat

Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC. Empty timestamps and coordinates are parsed as null. Spark's CSV
reader is too permissive and does not report why it rejects a line, so lines are read as text and validated here.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, size, split, when

from hailgrid.functions.text import is_full_match
from hailgrid.schemas import RIDE
from hailgrid.sources.tables import prevent_filter_pushdown
from hailgrid.sources.text_files import read_lines, stream_lines

VALID = "ok"

_TIMESTAMP_FIELDS = ("start_time", "end_time")

# Checks run in order, and the first one with a non-matching field sets the line's verdict. A trailing "|" in a
# pattern allows an empty field.
_CHECKS = {
    "bad_id": (("ride_id", "taxi_id"), r"\d{1,18}"),
    "bad_kind": (("is_start",), r"START|END"),
    "bad_time": (_TIMESTAMP_FIELDS, r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d|"),
    "bad_coordinate": (
        ("start_lon", "start_lat", "end_lon", "end_lat"),
        r"-?\d++(?:\.\d++)?+|",
    ),
}
_LINE_PATTERN = ",".join(
    f"(?:{pattern})" for names, pattern in _CHECKS.values() for _ in names
)


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line``, adding ``verdict`` and the nine ``schemas.RIDE`` columns (null unless it is "ok")."""
    raw_fields = {
        name: get("fields", position) for position, name in enumerate(RIDE.names)
    }
    # Each failed cast throws a costly exception internally, so convert the many empty fields to null first.
    non_empty = {name: when(field != "", field) for name, field in raw_fields.items()}
    timestamps = {
        name: concat(non_empty[name], lit("Z")).try_cast("timestamp")
        for name in _TIMESTAMP_FIELDS
    }
    values = {
        field.name: non_empty[field.name].try_cast(field.dataType) for field in RIDE
    }
    values |= {
        "is_start": raw_fields["is_start"] == "START",
        **{name: col(name) for name in _TIMESTAMP_FIELDS},
    }
    timestamp_checks = {
        name: (raw_fields[name] == "") | col(name).isNotNull()
        for name in _TIMESTAMP_FIELDS
    }

    # Fast path: a single regex accepts valid lines; only the rest are checked field by field.
    verdict = when(
        reduce(and_, timestamp_checks.values(), is_full_match("line", _LINE_PATTERN)),
        VALID,
    )
    verdict = verdict.when(size("fields") != len(RIDE), "field_count")
    for error_code, (names, pattern) in _CHECKS.items():
        field_checks = (
            is_full_match(raw_fields[name], pattern) & timestamp_checks.get(name, True)
            for name in names
        )
        verdict = verdict.when(~reduce(and_, field_checks), error_code)

    split_df = lines.withColumn(
        "fields", split("line", ",", len(RIDE) + 1)
    ).withColumns(timestamps)
    typed_cols = (
        when(col("verdict") == VALID, value).alias(name)
        for name, value in values.items()
    )
    return prevent_filter_pushdown(
        split_df.withColumn("verdict", verdict).select(
            *lines.columns, "verdict", *typed_cols
        )
    )


def read_rides(
    spark: SparkSession, folder: str, repartition: bool = False
) -> DataFrame:
    """Read and parse ride files, returning valid and invalid lines with their ``file_name``. See ``read_lines``."""
    return parse_ride_lines(read_lines(spark, folder, repartition))


def stream_rides(
    spark: SparkSession,
    folder: str,
    max_files: int | None = None,
    repartition: bool = False,
) -> DataFrame:
    """Stream ride files as they arrive, with the same output as ``read_rides``."""
    return parse_ride_lines(stream_lines(spark, folder, max_files, repartition))
