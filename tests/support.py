"""Helpers for building small test inputs and comparing results against DuckDB."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hailgrid.schemas import RIDE_EVENTS

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
CENTRE = (-74.0, 40.75)


def at(minutes: float | None = 0, **timedelta_kwargs: float) -> datetime | None:
    return (
        None
        if minutes is None
        else MIDNIGHT + timedelta(minutes=minutes, **timedelta_kwargs)
    )


def epoch_ms(minutes: float = 0, **timedelta_kwargs: float) -> int:
    return int(at(minutes, **timedelta_kwargs).timestamp() * 1000)


def point_km_north(km: float) -> tuple[float, float]:
    return CENTRE[0], CENTRE[1] + km / 111.195


def make_event(
    ride, is_start, start, end, origin=CENTRE, to=CENTRE, taxi=1, arrived=None
) -> dict:
    """Build a ride event from times in minutes after midnight. Arrival time defaults to the event time."""
    arrived = (start if is_start else end) if arrived is None else arrived
    values = ride, taxi, is_start, at(start), at(end), *origin, *to, at(arrived)
    return dict(zip(RIDE_EVENTS.names, values, strict=True))


def make_pickup(ride, minute, **event_kwargs) -> dict:
    return make_event(ride, True, minute, None, **event_kwargs)


def make_dropoff(ride, start, end, **event_kwargs) -> dict:
    return make_event(ride, False, start, end, **event_kwargs)


def _to_arrow_table(rows, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows, schema=RIDE_EVENTS) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_rows(path: Path, rows, schema=RIDE_EVENTS) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def append_stream_file(folder: Path, rows, schema=RIDE_EVENTS) -> str:
    """Write a new Parquet file to a streaming source directory and return the directory path."""
    write_rows(folder / f"{len(list(folder.glob('*')))}.parquet", rows, schema)
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first and with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(query).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    sort_keys = sorted(
        table.column_names, key=lambda name: table[name].type == pa.float64()
    )
    return pa.table(columns, table.column_names).sort_by(
        [(name, "ascending") for name in sort_keys]
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    actual = _normalize_table(actual.toArrow())
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for name in expected.column_names:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        if expected[name].type == pa.float64():
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-7, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual[name], expected[name], err_msg=name)


def planar_distance_km(lon, lat, to_lon, to_lat) -> np.ndarray:
    lon, lat, to_lon, to_lat = (
        np.asarray(value, dtype=np.float64) for value in (lon, lat, to_lon, to_lat)
    )
    return np.sqrt((84.237 * (to_lon - lon)) ** 2 + (111.195 * (to_lat - lat)) ** 2)
