"""Queries for travel-time model fitting, prediction and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from hailgrid.operators import block_models, sketches, travel_time
from hailgrid.plans import rides as jobs
from hailgrid.plans.incremental import refresh_travel_models
from hailgrid.queries import definitions as sql
from hailgrid.sources.tables import feed_path, read_feed
from hailgrid.workspace import new_scratch_dir


def travel_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each ride's duration in minutes from the rides completed before it started."""
    return jobs.predict_travel_times(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


def predict_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce a live job's predictions, using the arrival time of END events rather than their event time."""
    events = travel_time.model_events(read_feed(spark, data_dir, "ride_events"))
    return travel_time.predict_online(events, "arrived_at").select(
        "ride_id", "arrived_at", "predicted_minutes"
    )


def _predictions_sql(history_condition: str, columns: str) -> str:
    return f"""WITH {sql.CITY_RIDES}, lines AS (
    SELECT s.n, s.ride_id, s.arrived_at, s.km, {sql.LINEAR_FIT}
    FROM (SELECT *, row_number() OVER () AS n FROM starts) s
    LEFT JOIN trips t ON t.cell = s.cell AND t.sector = s.sector AND {history_condition} GROUP BY ALL)
SELECT {columns}, TRY_CAST({sql.PREDICTED_MINUTES} AS INT) AS predicted_minutes FROM lines"""


TRAVEL_TIME_PREDICTION_SQL = _predictions_sql("t.end_time < s.start_time", "ride_id")
PREDICT_ONLINE_SQL = _predictions_sql(
    "t.arrived_at < s.arrived_at", "ride_id, arrived_at"
)


def fit_travel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final linear model for each destination cell and direction."""
    return jobs.fit_travel_models(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


FIT_TRAVEL_MODELS_SQL = f"""WITH {sql.CITY_RIDES}
SELECT cell, sector, count(*) AS trips, {sql.LINEAR_FIT} FROM trips t GROUP BY ALL"""


def travel_models_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored models in daily increments and return every version of each model."""
    return refresh_travel_models(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


TRAVEL_MODELS_REFRESH_SQL = f"""WITH {sql.CITY_RIDES}, loaded AS (
    SELECT *, {sql.utc_day("arrived_at")} AS load_day FROM trips)
SELECT cell, sector, v.load_day, count(*) AS trips, {sql.LINEAR_FIT}
FROM (SELECT DISTINCT cell, sector, load_day FROM loaded) v JOIN loaded t USING (cell, sector)
WHERE t.load_day <= v.load_day GROUP BY ALL"""


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly error metrics for the online predictions."""
    return travel_time.prediction_accuracy(
        travel_time.model_events(read_feed(spark, data_dir, "ride_events"))
    )


PREDICTION_ACCURACY_SQL = f"""WITH {sql.CITY_RIDES}, lines AS (
    SELECT s.n, s.start_time, s.km, s.minutes, {sql.LINEAR_FIT}
    FROM (SELECT *, row_number() OVER () AS n FROM trips WHERE minutes > 0) s
    LEFT JOIN trips t ON t.cell = s.cell AND t.sector = s.sector AND t.end_time < s.start_time GROUP BY ALL)
SELECT {sql.period_start("start_time", 3600)} AS hour_start, count(*) AS trips, count(miss) AS predicted,
    avg(miss) AS mean_error, median(miss) AS median_error
FROM (SELECT *, abs({sql.PREDICTED_MINUTES} - minutes) AS miss FROM lines) GROUP BY ALL"""


def travel_time_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with hourly models, falling back to the cell or city level when history is insufficient."""
    return travel_time.predict_with_fallback(
        travel_time.model_events(read_feed(spark, data_dir, "ride_events"))
    )


def _history_sql(keys: str, join_condition: str) -> str:
    return f"""(
    SELECT s.*, {sql.LINEAR_FIT} FROM (SELECT DISTINCT {keys} FROM asked) s
    JOIN trips t ON {join_condition} AND t.end_time < s.hour_start
    GROUP BY ALL HAVING count(*) >= 10 AND slope IS NOT NULL)"""


TRAVEL_TIME_FALLBACK_SQL = f"""WITH {sql.CITY_RIDES}, asked AS (
    SELECT *, {sql.period_start("start_time", 3600)} AS hour_start FROM starts)
SELECT ride_id,
    CASE WHEN a.slope IS NOT NULL THEN 'sector' WHEN b.slope IS NOT NULL THEN 'cell'
        WHEN c.slope IS NOT NULL THEN 'city' ELSE 'none' END AS level,
    if(level = 'none', NULL, greatest(1, coalesce(
        a.intercept + a.slope * km, b.intercept + b.slope * km, c.intercept + c.slope * km))) AS predicted_minutes
FROM asked
LEFT JOIN {_history_sql("cell, sector, hour_start", "t.cell = s.cell AND t.sector = s.sector")} a
    USING (cell, sector, hour_start)
LEFT JOIN {_history_sql("cell, hour_start", "t.cell = s.cell")} b USING (cell, hour_start)
LEFT JOIN {_history_sql("hour_start", "true")} c USING (hour_start)"""


def trip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is far above or below the prediction of their block's linear model."""
    return block_models.find_trip_outliers(read_feed(spark, data_dir, "ride_events"))


TRIP_OUTLIERS_SQL = f"""WITH {sql.CITY_RIDES}, lines AS (
    SELECT block, {sql.LINEAR_FIT} FROM trips t GROUP BY ALL HAVING count(*) >= 20 AND slope IS NOT NULL),
fitted AS (
    SELECT ride_id, taxi_id, block, km, minutes, intercept + slope * km AS expected_minutes
    FROM trips JOIN lines USING (block))
SELECT * FROM fitted QUALIFY abs(minutes - expected_minutes)
    > greatest(1, 3 * sqrt(avg(pow(minutes - expected_minutes, 2)) OVER (PARTITION BY block)))"""


def robust_travel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model per destination block that is robust to outliers such as faulty meters and detours."""
    return block_models.fit_robust_lines(read_feed(spark, data_dir, "ride_events"))


def travel_time_rich_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest 20% of trips with a city-wide model trained on the earlier trips."""
    return jobs.train_city_model(
        spark, feed_path(data_dir, "ride_events"), new_scratch_dir(spark)
    )


def approx_trip_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of trip duration per destination block and hour of day."""
    return sketches.trip_time_quantiles(read_feed(spark, data_dir, "ride_events"))
