"""Tests for grid, window, tokenization and regression functions using hand-computed cases."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    timestamp_seconds,
    unix_millis,
    window,
)

from hailgrid.functions.clock import MINUTE, SlidingWindows, hour_of_day, utc_day
from hailgrid.functions.geo import CityGrid, bearing
from hailgrid.functions.regression import fit_line, merge_over, observation_moments
from hailgrid.operators.places import count_events_by_place, popular_places
from hailgrid.operators.rides import cell_centers, geofence_filter
from hailgrid.operators.running import preceding_rows_window
from hailgrid.operators.words import tokenize
from hailgrid.schemas import DOUBLE, FLOAT, INT, STRING, TIMESTAMP, make_schema
from tests.support import (
    at,
    make_dropoff,
    epoch_ms,
    make_df,
    make_pickup,
    collect_sorted,
)

NUMBERED_POINTS_SCHEMA = make_schema(n=INT, lon=FLOAT, lat=FLOAT)


def _evaluate_per_point(spark, points, expr):
    points_df = make_df(
        spark, [(n, *point) for n, point in enumerate(points)], NUMBERED_POINTS_SCHEMA
    )
    return [value for _, value in collect_sorted(points_df.select("n", expr))]


def test_grid_cells_cover_city_bounds_inclusively(spark):
    cells = {(-74.25, 40.5): 0, (-74.0, 40.75): 41088, (-73.625, 41.0): 81919}
    cells |= dict.fromkeys(
        [(0.0, 0.0), (None, 40.75), (-74.0, math.nan), (-73.62499, 41.0)]
    )
    assert _evaluate_per_point(
        spark, cells, CityGrid().cells.locate("lon", "lat")
    ) == list(cells.values())


@pytest.mark.parametrize(
    "city", [CityGrid(), CityGrid(2.0, 48.5, 2.75, 49.25, cells_per_degree=64)]
)
def test_cell_center_maps_back_to_same_cell(spark, city):
    centers_df = cell_centers(
        spark.range(city.cells.size).withColumn("cell", col("id")), city
    )
    assert centers_df.filter(
        ~city.cells.locate("lon", "lat").eqNullSafe(col("id"))
    ).isEmpty()


def test_bearing_is_measured_clockwise_from_north(spark):
    bearings = {
        (0.0, 1.0): 0,
        (1.0, 0.0): 90,
        (0.0, -1.0): 180,
        (-1.0, 0.0): 270,
        (0.0, 0.0): 0,
        (-1e-4, 1.0): 359,
    }
    assert _evaluate_per_point(
        spark, bearings, bearing(lit(0), lit(0), "lon", "lat")
    ) == list(bearings.values())


def test_geofence_requires_origin_and_destination_in_city(spark):
    events = [
        make_pickup(1, 0),
        make_pickup(2, 0, to=(0.0, 0.0)),
        make_pickup(3, 0, origin=(None, 40.75)),
    ]
    assert collect_sorted(geofence_filter(make_df(spark, events)), "ride_id") == [(1,)]


@pytest.mark.parametrize(
    ("events", "window_ends"),
    [
        ([make_pickup(1, 7)] * 20, [10, 15, 20]),
        ([make_pickup(1, 10)] * 20, [15, 20, 25]),
        ([make_pickup(1, 7)] * 19, []),
        ([make_pickup(1, 7)] * 10 + [make_dropoff(1, 0, 7)] * 10, []),
    ],
)
def test_popular_place_requires_twenty_events_of_same_type(spark, events, window_ends):
    expected = [
        (-73.9990234375, 40.7509765625, epoch_ms(end), True, 20) for end in window_ends
    ]
    assert (
        collect_sorted(popular_places(count_events_by_place(make_df(spark, events))))
        == expected
    )


@pytest.mark.parametrize(("length", "slide"), [(15, 5), (7, 3), (4, 4)])
def test_sliding_windows_match_spark_builtin_before_and_after_epoch(
    spark, length, slide
):
    times_df = spark.range(-60, 60).select(
        "id", timestamp_seconds(col("id") * 30).alias("time")
    )
    actual_df = times_df.select(
        "id", explode(SlidingWindows(length * MINUTE, slide * MINUTE).ends_ms("time"))
    )
    expected_df = times_df.select(
        "id", unix_millis(window("time", f"{length} minutes", f"{slide} minutes").end)
    )
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_rejects_invalid_window_and_grid_settings():
    with pytest.raises(ValueError):
        SlidingWindows(MINUTE, timedelta(minutes=2))
    with pytest.raises(ValueError):
        CityGrid(west=1, east=0)


def test_days_and_hours_are_utc(spark):
    times_df = make_df(
        spark, [(at(microseconds=-1),), (at(0),)], make_schema(time=TIMESTAMP)
    )
    expected = [(date(2023, 12, 31), 23), (date(2024, 1, 1), 0)]
    assert (
        collect_sorted(times_df.select(utc_day("time"), hour_of_day("time")))
        == expected
    )


def test_tokenize_splits_on_single_spaces_and_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a b a": "aba",
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": "a",
        "": [""],
        "   ": [],
        None: [],
    }
    cases |= {"a\tb\u00a0c": ["a\tb\u00a0c"]}
    lines_df = make_df(
        spark, [(line, line) for line in cases], make_schema(source=STRING, line=STRING)
    )
    assert collect_sorted(tokenize(lines_df)) == sorted(
        (line, word) for line, words in cases.items() for word in words
    )


def test_merged_moments_are_numerically_stable_for_large_values(spark):
    x = 1e6 + np.arange(10) / 512
    points_df = make_df(
        spark,
        [(value, 3 * (value - 1e6)) for value in x],
        make_schema(x=DOUBLE, y=DOUBLE),
    )
    merged_df = merge_over(
        points_df.withColumn("moments", observation_moments("x", "y")),
        "moments",
        preceding_rows_window([], ["x"]),
    )
    slopes = [
        slope
        for _, slope in collect_sorted(merged_df.select("x", fit_line("moments").slope))
    ]
    assert slopes == [None, None, *[pytest.approx(3, rel=1e-12)] * 8]
