"""Linear regression of travel time on distance, with one model per destination cell and direction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    lead,
    lit,
    struct,
    when,
)

from hailgrid.functions.clock import HOUR, elapsed, period_index, period_start
from hailgrid.functions.geo import CityGrid
from hailgrid.functions.regression import (
    MOMENTS,
    fit_line,
    evaluate_line,
    merge_over,
    aggregate_moments,
    observation_moments,
)
from hailgrid.operators import running
from hailgrid.operators.quantiles import exact_median
from hailgrid.operators.rides import (
    bin_trips,
    geofence_filter,
    trip_features,
    with_event_time,
)
from hailgrid.operators.skew import join_lookup
from hailgrid.schemas import INT, make_schema
from hailgrid.workspace import materialize

MODEL_KEY = ("cell", "sector")
MODEL_SCHEMA = make_schema(cell=INT, sector=INT, moments=MOMENTS)


def model_events(events: DataFrame, city: CityGrid = CityGrid()) -> DataFrame:
    """Prepare the model input: start events for prediction, and end events labelled with ``minutes`` for training.

    To prevent target leakage, ``minutes`` is null on start events even if they have an end time.
    """
    valid_events = with_event_time(geofence_filter(events, city)).dropna(
        subset=["start_time", "event_time"]
    )
    minutes = when(~col("is_start"), elapsed("start_time", "end_time")).alias("minutes")
    return trip_features(bin_trips(valid_events, city)).select(
        "ride_id",
        "is_start",
        "start_time",
        "event_time",
        "arrived_at",
        *MODEL_KEY,
        "km",
        minutes,
    )


def fit_models(events: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Aggregate ``moments`` per cell and sector from ``model_events`` output and merge in any ``earlier`` models.

    ``changed`` flags the models with at least one completed trip in ``events``.
    """
    models = (
        events.filter(~col("is_start"))
        .groupBy(*MODEL_KEY)
        .agg(aggregate_moments("km", "minutes").alias("moments"))
    )
    models = models.withColumn("changed", lit(True))
    if earlier is None:
        return models
    combined = models.unionByName(
        earlier.select(*MODEL_KEY, "moments", lit(False).alias("changed"))
    )
    version_window = Window.partitionBy(*MODEL_KEY).orderBy("changed")
    merged = merge_over(combined, "moments", version_window).withColumn(
        "newer", lead("changed").over(version_window)
    )
    return merged.filter(col("newer").isNull()).drop("newer")


def get_model_coefficients(models: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each model's coefficients for ``minutes = intercept + slope * km`` and its sample size, ``trips``."""
    fitted = models.withColumn("line", fit_line("moments"))
    return fitted.select(
        *MODEL_KEY,
        *extra_cols,
        col("moments.n").alias("trips"),
        "line.intercept",
        "line.slope",
    )


def _with_prediction(
    events: DataFrame,
    time_col: str,
    earlier: DataFrame | None = None,
    min_trips: int = 2,
) -> DataFrame:
    """Return start events with a whole-minute ``prediction`` from end events strictly earlier by ``time_col``."""
    initial_state = None if earlier is None else earlier.select(*MODEL_KEY, "moments")
    observation = observation_moments("km", "minutes")
    with_moments = running.with_prefix_aggregate_as_of(
        events,
        "moments",
        observation,
        running.MOMENTS,
        MODEL_KEY,
        time_col,
        initial_state,
    )
    # Round to six decimals before flooring, so that 11.999999999 from floating-point error becomes 12.
    prediction = floor(evaluate_line(fit_line("moments", min_trips), "km") + 5e-7)
    return with_moments.filter("is_start").withColumn("prediction", prediction)


def predict_online(
    events: DataFrame,
    time_col: str = "event_time",
    earlier: DataFrame | None = None,
    min_trips: int = 2,
) -> DataFrame:
    """Return the start events with ``predicted_minutes`` from the model as of just before each event.

    ``events`` is the output of ``model_events``, and ``earlier`` holds previously fitted models. The prediction is
    null until a model has ``min_trips`` trips of varying distance. Models fitted on very few trips can predict
    implausible or negative times, so raise ``min_trips`` for rider-facing use.
    """
    predicted = _with_prediction(events, time_col, earlier, min_trips)
    return predicted.select(
        *events.columns, col("prediction").try_cast("int").alias("predicted_minutes")
    )


def prediction_accuracy(events: DataFrame) -> DataFrame:
    """Compute the absolute error of online predictions per departure hour, for trips with a positive duration."""
    start_event = struct(lit(True).alias("is_start"), col("start_time").alias("time"))
    end_event = struct(lit(False).alias("is_start"), col("event_time").alias("time"))
    replayed = (
        events.filter(~col("is_start"))
        .select(
            *MODEL_KEY,
            "km",
            col("minutes").alias("actual"),
            inline(array(start_event, end_event)),
        )
        .filter(~col("is_start") | (col("actual") > 0))
        .withColumn("minutes", when(~col("is_start"), col("actual")))
    )
    errors = materialize(
        _with_prediction(replayed, "time").select(
            period_start("time", HOUR).alias("hour_start"),
            F.abs(col("prediction") - col("actual")).alias("error"),
        )
    )
    hourly = errors.groupBy("hour_start").agg(
        count("*").alias("trips"),
        count("error").alias("predicted"),
        avg("error").alias("mean_error"),
    )
    return hourly.join(
        exact_median(errors, ["hour_start"], "error", "median_error"),
        "hour_start",
        "left",
    )


def predict_with_fallback(events: DataFrame, min_trips: int = 10) -> DataFrame:
    """Predict each start from trips in earlier hours, using the most granular ``level`` that has ``min_trips``.

    The fallback order is destination cell sector, whole cell, then city. Trips are pre-aggregated into hourly
    moments, so the windows process one row per hour and sector rather than one per trip.
    """
    events = events.withColumn("hour", period_index("event_time", HOUR))

    def fit_on_prior_hours(hourly: DataFrame, output_col: str, *keys: str) -> DataFrame:
        frame = (
            Window.partitionBy(*keys)
            .orderBy("hour")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        merged = merge_over(
            hourly.withColumn(output_col, col("moments")), output_col, frame
        )
        return merged.withColumn(output_col, fit_line(output_col, min_trips))

    moments = aggregate_moments("km", "minutes").alias("moments")
    city_models = fit_on_prior_hours(
        events.groupBy("hour").agg(moments), "city_line"
    ).drop("moments")
    local_models = events.groupBy(*MODEL_KEY, "hour").agg(
        moments, bool_or("is_start").alias("asked")
    )
    local_models = fit_on_prior_hours(local_models, "cell_line", "cell")
    local_models = fit_on_prior_hours(local_models, "sector_line", *MODEL_KEY).filter(
        "asked"
    )

    lines_by_level = {
        level: col(f"{level}_line") for level in ("sector", "cell", "city")
    }
    level = coalesce(
        *(when(line.isNotNull(), name) for name, line in lines_by_level.items()),
        lit("none"),
    )
    selected_models = join_lookup(local_models, city_models, ["hour"]).select(
        *MODEL_KEY,
        "hour",
        level.alias("level"),
        coalesce(*lines_by_level.values()).alias("line"),
    )
    clamped_prediction = when(
        col("line").isNotNull(), greatest(evaluate_line("line", "km"), lit(1.0))
    )
    starts = join_lookup(
        events.filter("is_start"), selected_models, [*MODEL_KEY, "hour"]
    )
    return starts.select(
        "ride_id", "level", clamped_prediction.alias("predicted_minutes")
    )
