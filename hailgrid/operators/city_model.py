"""City-wide travel-time model based on distance, direction, location and time of day."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from hailgrid.functions.clock import hour_of_day, utc_day
from hailgrid.functions.geo import CityGrid, distance_km
from hailgrid.functions.regression import fit_line, aggregate_moments
from hailgrid.operators.quantiles import exact_quantile
from hailgrid.operators.rides import city_trips, trip_features
from hailgrid.operators.ridge import fit_ridge_regression
from hailgrid.schemas import DOUBLE, STRING, make_schema
from hailgrid.workspace import create_local_table

MAX_TRIP_MINUTES = 120.0
TRAIN_FRACTION = Fraction(4, 5)
PARAMETER_SCHEMA = make_schema(name=STRING, value=DOUBLE)

# Features for predicting log(1 + minutes). Traffic slows a trip proportionally, so all of them scale with ``length``.
# ``night`` and ``weekend`` let the model generalize to hours missing from the training data.
_FEATURE_EXPRS = {
    "distance": "length",
    "distance_squared": "length * length",
    "night": "length * int(hour % 24 < 6)",
    "weekend": "length * int(hour >= 24)",
    **{
        f"{trig_fn}_{n}": f"length * {trig_fn}({n} * radians(direction))"
        for trig_fn in ("sin", "cos")
        for n in (1, 2, 4)
    },
    **{
        f"{endpoint}_within_{km}": f"length * exp(-{endpoint}_from_centre / {km})"
        for endpoint in ("start", "end")
        for km in (3, 10)
    },
}
# One additional feature for each value of ``hour``.
_HOUR_LABELS = [
    f"{day_type}_{hour}" for day_type in ("weekday", "weekend") for hour in range(24)
]


def _with_features(rides: DataFrame, centre_lon: float, centre_lat: float) -> DataFrame:
    """Add ``length``, ``hour`` and the feature columns, which depend only on a ride's coordinates and start time."""
    centre = lit(centre_lon), lit(centre_lat)
    inputs = {
        "length": log1p("km"),
        "hour": hour_of_day("start_time")
        + when(weekday(utc_day("start_time")) >= 5, 24).otherwise(0),
        "start_from_centre": distance_km("start_lon", "start_lat", *centre),
        "end_from_centre": distance_km("end_lon", "end_lat", *centre),
    }
    features = {name: expr(formula) for name, formula in _FEATURE_EXPRS.items()}
    return trip_features(rides).withColumns(inputs).withColumns(features)


@dataclass(frozen=True)
class CityModel:
    """A ridge regression of log travel time, with a simple linear regression on distance as its baseline.

    ``parameters`` is empty if the training trips varied too little in distance to fit a model.
    """

    parameters: dict[str, float]

    @classmethod
    def train(cls, trips: DataFrame, city: CityGrid = CityGrid()) -> "CityModel":
        baseline = (
            trips.agg(aggregate_moments("km", "minutes").alias("all"))
            .select(fit_line("all"))
            .first()[0]
        )
        if baseline is None:
            return cls({})
        centre = {
            "centre_lon": (city.west + city.east) / 2,
            "centre_lat": (city.south + city.north) / 2,
        }
        hour_features = array_insert(
            array_repeat(lit(0.0), len(_HOUR_LABELS) - 1),
            col("hour") + 1,
            col("length"),
        )
        features = concat(array(lit(1.0), *_FEATURE_EXPRS), hour_features)
        weights = fit_ridge_regression(
            _with_features(trips, **centre), features, log1p("minutes"), penalty=5e-4
        )
        baseline_params = {
            "baseline_intercept": baseline.intercept,
            "baseline_slope": baseline.slope,
        }
        return cls(
            centre
            | baseline_params
            | dict(
                zip(["intercept", *_FEATURE_EXPRS, *_HOUR_LABELS], weights, strict=True)
            )
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add ``baseline_minutes`` and ``predicted_minutes`` to completed or ongoing rides, in batch or streaming."""
        params = self.parameters
        if not params:
            return rides.withColumns(
                dict.fromkeys(
                    ["baseline_minutes", "predicted_minutes"], lit(None).cast(DOUBLE)
                )
            )
        hour_term = lit([params[name] for name in _HOUR_LABELS])[col("hour")] * col(
            "length"
        )
        log_minutes = (
            params["intercept"]
            + hour_term
            + sum(params[name] * col(name) for name in _FEATURE_EXPRS)
        )
        return _with_features(rides, params["centre_lon"], params["centre_lat"]).select(
            *rides.columns,
            (params["baseline_intercept"] + params["baseline_slope"] * col("km")).alias(
                "baseline_minutes"
            ),
            least(greatest(expm1(log_minutes), lit(0.0)), lit(MAX_TRIP_MINUTES)).alias(
                "predicted_minutes"
            ),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_table(
            spark, self.parameters.items(), PARAMETER_SCHEMA
        ).coalesce(1)

    @classmethod
    def from_table(cls, parameters: DataFrame) -> "CityModel":
        return cls(dict(parameters.collect()))


def split_by_time(
    events: DataFrame, city: CityGrid = CityGrid()
) -> tuple[DataFrame, DataFrame]:
    """Split trips of plausible duration into ``(training, test)`` at a cutoff time.

    The training set holds trips that end by the cutoff; the test set holds the 20% that start after it.
    """
    trips = city_trips(events, city).filter(
        (col("minutes") > 0) & (col("minutes") <= MAX_TRIP_MINUTES)
    )
    cutoff = timestamp_micros(
        lit(exact_quantile(trips, unix_micros("start_time"), TRAIN_FRACTION)).cast(
            "long"
        )
    )
    return trips.filter(col("end_time") <= cutoff), trips.filter(
        col("start_time") > cutoff
    )
