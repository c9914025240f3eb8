"""Reading and parsing of point queries entered by dispatchers: ``lon, lat``, optionally followed by more fields."""

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    btrim,
    get,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from hailgrid.functions.geo import is_finite_point
from hailgrid.functions.text import is_full_match
from hailgrid.schemas import QUERY_LINES

_DECIMAL_PATTERN = r"[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?"


def read_query_lines(
    reader: DataFrameReader | DataStreamReader, path: str, plain_text: bool = False
) -> DataFrame:
    """Read ``schemas.QUERY_LINES`` rows from a Parquet table, or from small text files with one query per line.

    For text files, ``registered_at`` is the file's modification time. ``query_id`` is a hash of the file name and
    line position, so it is deterministic across runs.
    """
    if not plain_text:
        return reader.schema(QUERY_LINES).parquet(path).select(*QUERY_LINES.names)
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    numbered = reader.text(path, wholetext=True).select("_metadata", posexplode(lines))
    queries = numbered.select(
        xxhash64("_metadata.file_name", "pos"),
        "_metadata.file_modification_time",
        "col",
    )
    return queries.toDF(*QUERY_LINES.names)


def _number(position: int) -> Column:
    text = btrim(get(split("line", ",", 3), position), lit(" \t"))
    return when(is_full_match(text, _DECIMAL_PATTERN), text.try_cast("float"))


def parse_query_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_valid``, ``lon`` and ``lat``. Coordinates are null unless ``line`` starts with two finite floats."""
    lon, lat = _number(0), _number(1)
    is_valid = is_finite_point(lon, lat)
    return lines.withColumns(
        {"is_valid": is_valid, "lon": when(is_valid, lon), "lat": when(is_valid, lat)}
    )
