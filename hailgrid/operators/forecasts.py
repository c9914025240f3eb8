"""Pick-up forecasts. Each model is trained on the earliest 80% of the data and tested on the rest."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    map_from_entries,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_millis,
    when,
)

from hailgrid.functions.clock import (
    DAY,
    HOUR,
    SlidingWindows,
    to_micros,
    to_millis,
    period_index,
    period_start,
)
from hailgrid.functions.geo import CityGrid
from hailgrid.operators.places import POPULAR_THRESHOLD
from hailgrid.operators.quantiles import exact_quantile
from hailgrid.operators.rides import city_pickups
from hailgrid.operators.ridge import (
    predict_probability,
    fit_logistic_regression,
    fit_ridge_regression,
)
from hailgrid.operators.windows import explode_sliding_windows
from hailgrid.workspace import materialize

TRAIN_FRACTION = Fraction(4, 5)

# Regularization strength towards each model's baseline. Both have less effect as the training set grows.
_DEMAND_SHRINKAGE = 3
_POPULARITY_PENALTY = 1.0


def _build_hourly_history(
    counts: DataFrame, num_blocks: int, lookback: timedelta
) -> DataFrame:
    """Return a row per block for every hour with a pick-up anywhere, with features from earlier hours only."""
    # The map holds at most one entry per grid block.
    by_block = map_from_entries(collect_list(struct("block", "pickups")))
    dense_counts = (
        counts.groupBy("hour")
        .agg(F.sum("pickups").alias("citywide"), by_block.alias("by_block"))
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumn("pickups", coalesce(try_element_at("by_block", "block"), lit(0)))
        .drop("by_block")
    )
    block_window = Window.partitionBy("block").orderBy("hour")
    previous_hour = block_window.rangeBetween(-1, -1)
    all_preceding = block_window.rangeBetween(Window.unboundedPreceding, -1)
    same_hour = (
        Window.partitionBy("block", pmod("hour", 24))
        .orderBy("hour")
        .rangeBetween(-(lookback // HOUR), -1)
    )
    return dense_counts.withColumns(
        {
            "previous_pickups": coalesce(F.sum("pickups").over(previous_hour), lit(0)),
            "previous_citywide": coalesce(
                F.sum("citywide").over(previous_hour), lit(0)
            ),
            "usual_citywide": avg("citywide").over(same_hour),
            "share": F.sum("pickups").over(all_preceding)
            / F.sum("citywide").over(all_preceding),
            "first_hour": F.min(when(col("pickups") > 0, col("hour"))).over(
                all_preceding
            ),
        }
    )


def forecast_demand(
    events: DataFrame, city: CityGrid = CityGrid(), lookback: timedelta = 28 * DAY
) -> DataFrame:
    """Return actual ``pickups`` and a one-hour-ahead ``forecast`` per test hour and block seen in training.

    The forecast is a weighted sum of three predictors: the block's previous-hour count, its historical share of the
    citywide previous-hour count, and its historical share of the citywide mean for this hour of day over
    ``lookback``. Ridge regression fits adjustments to initially equal weights.
    """
    block = city.blocks.locate("lon", "lat").alias("block")
    hour = period_index("event_time", HOUR).alias("hour")
    counts = materialize(
        city_pickups(events, city).groupBy(block, hour).agg(count("*").alias("pickups"))
    )
    cutoff = lit(exact_quantile(counts, col("hour"), TRAIN_FRACTION, weight="pickups"))
    predictors = [
        col("previous_pickups"),
        col("share") * col("previous_citywide"),
        col("share") * coalesce("usual_citywide", "previous_citywide"),
    ]
    history = materialize(
        _build_hourly_history(counts, city.blocks.size, lookback).filter(
            col("first_hour") < cutoff
        )
    )
    training = history.filter(
        (col("hour") < cutoff) & col("usual_citywide").isNotNull()
    )
    baseline = sum(predictors) / len(predictors)
    coefficients = fit_ridge_regression(
        training, array(*predictors), col("pickups") - baseline, 1e-3, _DEMAND_SHRINKAGE
    )
    prediction = sum(
        (coefficient * predictors[i] for i, coefficient in enumerate(coefficients)),
        baseline,
    )
    return history.filter(col("hour") >= cutoff).select(
        "block",
        timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start"),
        "pickups",
        "previous_pickups",
        greatest(prediction, lit(0.0)).alias("forecast"),
    )


def forecast_popular_places(
    events: DataFrame,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    min_pickups: int = 10,
    threshold: int = POPULAR_THRESHOLD,
) -> DataFrame:
    """Predict, per test window, the ``probability`` that a cell with ``min_pickups`` or more is popular a window later.

    The baseline is the rate at which popular cells stay popular and other cells become popular. A logistic
    regression adjusts it using the cell's count trend and recent activity. To avoid leakage, both are fitted only
    on examples whose label was known by the end of the first test window.
    """
    length_ms = to_millis(windows.length)
    window_end = col("window_end_ms")
    panes = (
        city_pickups(events, city)
        .groupBy("cell", period_start("event_time", windows.pane).alias("pane"))
        .count()
    )
    pane_age_ms = window_end - unix_millis("pane")
    counts = (
        explode_sliding_windows(panes, "pane", windows)
        .groupBy("cell", window_end)
        .agg(
            F.sum("count").alias("cnt"),
            F.sum(when(pane_age_ms <= to_millis(windows.pane), col("count"))).alias(
                "newest"
            ),
            F.sum(when(pane_age_ms == length_ms, col("count"))).alias("oldest"),
        )
    )
    cell_window = Window.partitionBy("cell").orderBy(window_end)
    frames = {
        "upcoming": (length_ms, length_ms),
        "preceding": (-length_ms, -length_ms),
        "earlier": (-6 * length_ms, -2 * length_ms),
    }
    lead_lag_counts = counts.withColumns(
        {
            name: F.sum("cnt").over(cell_window.rangeBetween(*bounds))
            for name, bounds in frames.items()
        }
    )
    examples = materialize(lead_lag_counts.filter(col("cnt") >= min_pickups).fillna(0))

    cutoff = lit(exact_quantile(examples, window_end, TRAIN_FRACTION))
    popular_next = col("upcoming") >= threshold
    features = [
        log1p(name) for name in ("cnt", "newest", "oldest", "preceding", "earlier")
    ]
    probability = _fit_probability(
        examples.filter(window_end + length_ms <= cutoff),
        col("cnt") >= threshold,
        features,
        popular_next,
    )
    forecast_columns = popular_next.alias("popular_next"), probability.alias(
        "probability"
    )
    return examples.filter(window_end >= cutoff).select(
        "cell", window_end, "cnt", *forecast_columns
    )


def _fit_probability(
    training: DataFrame, naive_prediction: Column, features: list[Column], label: Column
) -> Column:
    """Fit a smoothed ``label`` rate per ``naive_prediction`` group, adjusted by the group-centred ``features``."""
    group_rows = (
        training.groupBy(naive_prediction)
        .agg(count("*"), count_if(label), *map(avg, features))
        .collect()
    )
    stats_by_group = {group: stats for group, *stats in group_rows}

    def build_baseline(group: bool) -> Column:
        num_examples, num_positives, *feature_means = stats_by_group.get(
            group, [0.0] * (2 + len(features))
        )
        # Smooth with one pseudo-observation, weighted 3:1 in favour of the naive prediction.
        rate = (num_positives + (0.75 if group else 0.25)) / (num_examples + 1)
        return lit(
            [math.log(rate / (1 - rate)), float(num_examples > 0), *feature_means]
        )

    baseline = when(naive_prediction, build_baseline(True)).otherwise(
        build_baseline(False)
    )
    log_odds, has_examples = baseline[0], baseline[1]
    deviations = [
        has_examples * (feature - baseline[i]) for i, feature in enumerate(features, 2)
    ]
    return predict_probability(
        log_odds,
        deviations,
        fit_logistic_regression(
            training, log_odds, deviations, label, _POPULARITY_PENALTY
        ),
    )
