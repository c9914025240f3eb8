"""Travel-time regression per destination block: outlier detection and robust (Huber) line fitting."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from hailgrid.functions.geo import CityGrid
from hailgrid.functions.regression import (
    fit_line,
    can_fit_line,
    evaluate_line,
    aggregate_moments,
)
from hailgrid.operators.rides import city_trips
from hailgrid.operators.skew import join_lookup
from hailgrid.schemas import DOUBLE, INT, LONG, make_schema
from hailgrid.workspace import cached, create_local_table

MIN_TRIPS = 20

ROBUST_LINE_SCHEMA = make_schema(
    block=INT, trips=LONG, intercept=DOUBLE, slope=DOUBLE, loss=DOUBLE
)
_TRIAL_LINE_SCHEMA = make_schema(
    trial=INT, block=INT, centre=DOUBLE, level=DOUBLE, slope=DOUBLE
)

# Candidate steps for each iteration, as (outlier curvature weight, step size). The first is iteratively reweighted
# least squares, which never increases the loss; the last is Newton's step, which converges to the exact minimum.
_STEPS = ((1.0, 1.0), (1.0, 3.0), (1.0, 100.0), (0.1, 1.0), (1e-3, 1.0), (1e-9, 1.0))
_CONVERGENCE_TOLERANCE = 1e-9


def _block_trips(events: DataFrame, city: CityGrid) -> DataFrame:
    return city_trips(events, city).select(
        "ride_id", "taxi_id", col("to_block").alias("block"), "km", "minutes"
    )


def _block_moments(trips: DataFrame, min_trips: int) -> DataFrame:
    moments = trips.groupBy("block").agg(
        aggregate_moments("km", "minutes").alias("moments")
    )
    return moments.filter(can_fit_line("moments", min_trips)).withColumn(
        "line", fit_line("moments")
    )


def find_trip_outliers(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    min_trips: int = MIN_TRIPS,
    rmse_factor: float = 3,
    min_minutes: float = 1,
) -> DataFrame:
    """Return trips that are outliers from their block's least-squares line.

    An outlier's absolute residual exceeds both ``min_minutes`` and ``rmse_factor`` times the block's RMSE.
    """
    trips = _block_trips(events, city)
    fitted = join_lookup(
        trips,
        _block_moments(trips, min_trips).select("block", "line"),
        ["block"],
        "inner",
    )
    fitted = fitted.select(
        *trips.columns, evaluate_line("line", "km").alias("expected_minutes")
    )
    residual = col("minutes") - col("expected_minutes")
    block_rmse = fitted.groupBy("block").agg(
        sqrt(avg(residual * residual)).alias("spread")
    )
    is_outlier = F.abs(residual) > greatest(
        lit(min_minutes), rmse_factor * col("spread")
    )
    return (
        join_lookup(fitted, block_rmse, ["block"], "inner")
        .filter(is_outlier)
        .select(*fitted.columns)
    )


class _Trial(NamedTuple):
    """A candidate line ``(minutes at the block's mean distance, slope)`` with its loss, negative gradient and curvature."""

    loss: float
    line: np.ndarray
    descent: np.ndarray
    inlier_curvature: np.ndarray
    outlier_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        curvatures = (
            (self.inlier_curvature + weight * self.outlier_curvature, step_size)
            for weight, step_size in _STEPS
        )
        return [
            self.line + step_size * np.linalg.lstsq(curvature, self.descent)[0]
            for curvature, step_size in curvatures
        ]


def fit_robust_lines(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    min_trips: int = MIN_TRIPS,
    delta: float = 2.0,
) -> DataFrame:
    """Fit a line per block minimizing mean Huber ``loss``: quadratic up to ``delta`` minutes of error, linear beyond.

    Each iteration runs one aggregation over the trips to score a few candidate lines for every unconverged block.
    Only the scores, nine numbers per line, are collected to the driver to choose the next candidates.
    """
    with cached(_block_trips(events, city).select("block", "km", "minutes")) as trips:
        blocks = {row.block: row for row in _block_moments(trips, min_trips).collect()}
        centres = {block: row.moments.mean_x for block, row in blocks.items()}
        lines = {
            block: [np.array([row.moments.mean_y, row.line.slope]), np.zeros(2)]
            for block, row in blocks.items()
        }
        best: dict[int, _Trial] = {}
        while lines:
            trials, lines = _select_best_trials(trips, lines, centres, delta), {}
            for block, trial in trials.items():
                if block not in best or trial.loss < best[
                    block
                ].loss - _CONVERGENCE_TOLERANCE * (1 + best[block].loss):
                    best[block], lines[block] = trial, trial.next_lines()
    rows = [
        (
            block,
            blocks[block].moments.n,
            float(centred_intercept - slope * centres[block]),
            float(slope),
            trial.loss,
        )
        for block, trial in best.items()
        for centred_intercept, slope in [trial.line]
    ]
    return create_local_table(events.sparkSession, rows, ROBUST_LINE_SCHEMA)


def _select_best_trials(
    trips: DataFrame,
    lines: dict[int, list[np.ndarray]],
    centres: dict[int, float],
    delta: float,
) -> dict[int, _Trial]:
    candidates = [
        (block, line) for block, block_lines in lines.items() for line in block_lines
    ]
    rows = [
        (trial_id, block, centres[block], *line)
        for trial_id, (block, line) in enumerate(candidates)
    ]
    candidates_df = create_local_table(trips.sparkSession, rows, _TRIAL_LINE_SCHEMA)

    x, error = col("x"), col("error")
    clipped_error = greatest(lit(-delta), least(lit(delta), error))
    inlier_weight = when(F.abs(error) <= delta, 1.0).otherwise(0.0)
    outlier_weight = when(
        F.abs(error) > delta, try_divide(lit(delta), F.abs(error))
    ).otherwise(0.0)
    scores = (
        # Safe to broadcast: there are only a few candidate lines per grid block.
        trips.join(broadcast(candidates_df), "block")
        .withColumn("x", col("km") - col("centre"))
        .withColumn("error", col("minutes") - col("level") - col("slope") * x)
        .groupBy("trial")
        .agg(
            avg(clipped_error * (error - clipped_error / 2)).alias("loss"),
            array(avg(clipped_error), avg(clipped_error * x)),
            *(
                array(avg(weight), avg(weight * x), avg(weight * x * x))
                for weight in (inlier_weight, outlier_weight)
            ),
        )
    )
    best: dict[int, _Trial] = {}
    for trial_id, loss, descent, *weighted_moments in scores.collect():
        block, line = candidates[trial_id]
        if block not in best or loss < best[block].loss:
            best[block] = _Trial(
                loss,
                line,
                np.array(descent),
                *(np.array([m[:2], m[1:]]) for m in weighted_moments),
            )
    return best
