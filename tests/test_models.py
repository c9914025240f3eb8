"""Tests for travel-time models and forecasts: hand-computed cases, optimality, held-out accuracy and data leakage."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from hailgrid.operators import forecasts
from hailgrid.operators.block_models import fit_robust_lines
from hailgrid.operators.travel_time import model_events, predict_online
from hailgrid.plans.rides import apply_city_model, train_city_model
from hailgrid.queries import definitions as sql
from hailgrid.queries import places, travel_time
from hailgrid.sources.tables import feed_path
from tests.support import (
    assert_same_rows,
    at,
    make_dropoff,
    run_duckdb_query,
    epoch_ms,
    make_event,
    make_df,
    point_km_north,
    make_pickup,
    collect_sorted,
)


def test_online_prediction_uses_only_dropoffs_strictly_before_pickup(spark):
    events = [
        make_pickup(1, 0, origin=point_km_north(1)),
        make_dropoff(1, 0, 5, origin=point_km_north(1)),
        make_pickup(2, 6, origin=point_km_north(2)),
        make_dropoff(2, 6, 14, origin=point_km_north(2)),
        make_pickup(3, 14, origin=point_km_north(3.5)),
        make_event(4, True, 15, 16, origin=point_km_north(3.5)),
        make_pickup(5, 20, origin=point_km_north(3.5)),
        make_pickup(6, 20, origin=point_km_north(-3.5)),
        make_dropoff(3, 14, 500, origin=point_km_north(3.5)),
    ]
    predictions = collect_sorted(
        predict_online(model_events(make_df(spark, events))),
        "ride_id",
        "predicted_minutes",
    )
    assert predictions == [(1, None), (2, None), (3, None), (4, 12), (5, 12), (6, None)]


def _mean_huber_loss(residuals: np.ndarray) -> float:
    return np.where(
        abs(residuals) <= 2, residuals**2 / 2, 2 * abs(residuals) - 2
    ).mean()


def _bisect_decreasing(func) -> float:
    low, high = -1e12, 1e12
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if func(mid) > 0 else (low, mid)
    return low


def _min_huber_loss(km: np.ndarray, minutes: np.ndarray) -> float:
    """Find the minimum mean Huber loss by bisection on the slope, with a nested bisection for the intercept."""

    def compute_residuals(slope: float) -> np.ndarray:
        detrended = minutes - slope * (km - km.mean())
        return detrended - _bisect_decreasing(
            lambda intercept: np.clip(detrended - intercept, -2, 2).sum()
        )

    return _mean_huber_loss(
        compute_residuals(
            _bisect_decreasing(
                lambda slope: np.clip(compute_residuals(slope), -2, 2)
                @ (km - km.mean())
            )
        )
    )


def _assert_optimal(model: tuple, km: np.ndarray, minutes: np.ndarray) -> None:
    _, trip_count, intercept, slope, loss = model
    assert trip_count == len(km)
    assert loss == pytest.approx(
        _mean_huber_loss(minutes - intercept - slope * km), rel=1e-7, abs=1e-9
    )
    assert loss <= _min_huber_loss(km, minutes) * 1.00001 + 1e-7


def test_robust_regression_minimizes_huber_loss(spark, data_dir):
    trips = run_duckdb_query(
        data_dir, f"WITH {sql.CITY_RIDES} SELECT block, km, minutes FROM trips"
    ).to_pandas()
    trips_by_block = {
        block: rows
        for block, rows in trips.groupby("block")
        if len(rows) >= 20 and np.ptp(rows.km) > 0.001
    }
    models = collect_sorted(travel_time.robust_travel_models(spark, data_dir))
    assert [model[0] for model in models] == list(trips_by_block)
    for model, rows in zip(models, trips_by_block.values(), strict=True):
        _assert_optimal(model, rows.km.to_numpy(), rows.minutes.to_numpy())


def test_robust_regression_handles_perfect_fits_and_outlier_only_data(spark):
    rng = np.random.default_rng(5)
    steps = np.arange(1, 41)
    km = steps / 512 * 111.195
    durations = [
        2.0 * steps,
        rng.normal(0, 1e6, 40),
        rng.standard_cauchy(40) * 300,
        np.where(steps % 2, 1e7, steps),
    ]
    durations = [np.rint(minutes) for minutes in durations]
    events = [
        make_dropoff(
            n,
            0,
            float(minute),
            origin=(-74 + n / 16, 40.75 + step / 512),
            to=(-74 + n / 16, 40.75),
        )
        for n, minutes in enumerate(durations)
        for step, minute in zip(steps, minutes, strict=True)
    ]
    for model, minutes in zip(
        collect_sorted(fit_robust_lines(make_df(spark, events))), durations, strict=True
    ):
        _assert_optimal(model, km, minutes)


HELD_OUT_TRIPS_SQL = f"""WITH {sql.CITY_RIDES}, kept AS (FROM trips WHERE minutes > 0 AND minutes <= 120),
cut AS (SELECT list(start_time ORDER BY start_time)[(4 * count(*) + 4) // 5] AS cut FROM kept),
line AS (SELECT {sql.LINEAR_FIT} FROM kept t, cut WHERE end_time <= cut)
SELECT ride_id, minutes, intercept + slope * km AS baseline_minutes FROM kept, cut, line WHERE start_time > cut"""


def test_city_model_beats_linear_baseline_and_reloads_for_inference(
    spark, sample_dir, tmp_path
):
    events_path = feed_path(sample_dir, "ride_events")
    holdout_df = train_city_model(spark, events_path, str(tmp_path))
    assert_same_rows(
        holdout_df.drop("predicted_minutes"),
        run_duckdb_query(sample_dir, HELD_OUT_TRIPS_SQL),
    )
    mae_exprs = (
        avg(F.abs(col(name) - col("minutes")))
        for name in ("predicted_minutes", "baseline_minutes")
    )
    model_error, baseline_error = holdout_df.agg(*mae_exprs).first()
    assert model_error < 0.75 * baseline_error

    predictions_df = apply_city_model(
        spark, events_path, str(tmp_path), str(tmp_path / "applied")
    )
    assert (
        holdout_df.join(
            predictions_df, ["ride_id", "predicted_minutes"], "semi"
        ).count()
        > 0.9 * holdout_df.count()
    )


def test_city_model_predictions_are_bounded_on_edge_case_trips(spark, awkward_dir):
    holdout_df = travel_time.travel_time_rich_model(spark, awkward_dir)
    assert_same_rows(
        holdout_df.drop("predicted_minutes"),
        run_duckdb_query(awkward_dir, HELD_OUT_TRIPS_SQL),
    )
    assert all(
        0 <= minutes <= 120
        for (minutes,) in collect_sorted(holdout_df, "predicted_minutes")
    )


def test_demand_forecast_covers_every_known_block_and_test_hour(spark, data_dir):
    expected_sql = f"""WITH {sql.CITY_EVENTS},
    pickups AS (SELECT block, {sql.period("event_time", 3600)} AS h FROM city_events WHERE is_start),
    cut AS (SELECT list(h ORDER BY h)[(4 * count(*) + 4) // 5] AS cut FROM pickups)
    SELECT block, to_timestamp(h * 3600) AS hour_start,
        (SELECT count(*) FROM pickups p WHERE p.block = b.block AND p.h = t.h) AS pickups,
        (SELECT count(*) FROM pickups p WHERE p.block = b.block AND p.h = t.h - 1) AS previous_pickups
    FROM (SELECT DISTINCT block FROM pickups, cut WHERE h < cut) b,
        (SELECT DISTINCT h FROM pickups, cut WHERE h >= cut) t"""
    forecast_df = places.demand_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("forecast"), run_duckdb_query(data_dir, expected_sql)
    )
    assert all(
        0 <= value < math.inf for (value,) in collect_sorted(forecast_df, "forecast")
    )


def test_demand_forecast_learns_daily_seasonality_without_leakage(spark):
    rng = np.random.default_rng(2)
    events = [
        make_pickup(0, 60 * hour, origin=point_km_north(5 * block))
        for hour in range(144)
        for block in range(3)
        for _ in range(rng.poisson((1 + block) * (2 + 4 * (hour % 6 < 2))))
    ]
    forecast_df = forecasts.forecast_demand(make_df(spark, events))
    sse_exprs = (
        F.sum((col(name) - col("pickups")) ** 2)
        for name in ("forecast", "previous_pickups")
    )
    model_error, naive_error = forecast_df.agg(*sse_exprs).first()
    assert model_error < 0.5 * naive_error

    perturbed_events = [
        make_pickup(0, 60 * 143) if row["start_time"] == at(60 * 143) else row
        for row in events
    ]
    perturbed_forecast_df = forecasts.forecast_demand(make_df(spark, perturbed_events))
    assert_same_rows(
        perturbed_forecast_df.drop("pickups"), forecast_df.drop("pickups").toArrow()
    )


def test_popularity_forecast_covers_every_busy_test_window(spark, data_dir):
    expected_sql = f"""WITH {sql.WINDOW_COUNTS}, cases AS (FROM counts WHERE is_start AND cnt >= 10)
    SELECT cell, window_end_ms, cnt, EXISTS (
        FROM cases n WHERE n.cell = c.cell AND n.window_end_ms = c.window_end_ms + 900000 AND n.cnt >= 20
    ) AS popular_next FROM cases c
    WHERE window_end_ms >= (SELECT list(window_end_ms ORDER BY window_end_ms)[(4 * count(*) + 4) // 5] FROM cases)"""
    forecast_df = places.popular_place_forecast(spark, data_dir)
    assert_same_rows(
        forecast_df.drop("probability"), run_duckdb_query(data_dir, expected_sql)
    )
    assert all(
        0 <= value <= 1 for (value,) in collect_sorted(forecast_df, "probability")
    )


def test_popularity_forecast_beats_naive_baseline_without_leakage(spark):
    rng = np.random.default_rng(4)
    events = [
        make_pickup(0, 5 * pane, origin=point_km_north(cell))
        for pane in range(400)
        for cell in range(3)
        for _ in range(rng.poisson(6.5 + 3 * math.sin(pane / 4 + cell)))
    ]
    forecast_df = forecasts.forecast_popular_places(make_df(spark, events))
    label = col("popular_next").cast("int")
    naive_prediction = (col("cnt") >= 20).cast("int")
    model_error, naive_error = forecast_df.agg(
        *(avg((p - label) ** 2) for p in (col("probability"), naive_prediction))
    ).first()
    assert model_error < 0.75 * naive_error

    # Extra pickups in windows that already meet the count threshold add no samples, so the train/test split is unchanged.
    perturbed_forecast_df = forecasts.forecast_popular_places(
        make_df(spark, events + [make_pickup(0, 5 * 383)] * 50)
    )
    is_before_spike = col("window_end_ms") <= epoch_ms(5 * 383)
    assert_same_rows(
        perturbed_forecast_df.where(is_before_spike).drop("popular_next"),
        forecast_df.where(is_before_spike).drop("popular_next").toArrow(),
    )


@pytest.mark.parametrize(
    ("usual", "exceptional"), [(9, 4), (4, 9)], ids=["nearly always", "nearly never"]
)
def test_popularity_forecast_beats_naive_baseline_with_imbalanced_classes(
    spark, usual, exceptional
):
    pane_counts = (
        exceptional if 100 <= pane % 300 < 103 else usual for pane in range(1800)
    )
    events = [
        make_pickup(0, 5 * pane)
        for pane, pickup_count in enumerate(pane_counts)
        for _ in range(pickup_count)
    ]
    forecast_df = forecasts.forecast_popular_places(make_df(spark, events))
    cnt, label, probability = np.array(
        collect_sorted(forecast_df, "cnt", "popular_next", "probability")
    ).T
    assert len(cnt) >= 300
    assert np.mean((probability - label) ** 2) < 0.75 * np.mean((cnt >= 20) != label)
