"""Batch jobs over ride files and ride events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hailgrid.functions.clock import SlidingWindows
from hailgrid.functions.geo import CityGrid
from hailgrid.operators import nearest, places, quality, travel_time
from hailgrid.operators.city_model import CityModel, split_by_time
from hailgrid.operators.rides import geofence_filter, with_event_time, within_city
from hailgrid.schemas import RIDE, RIDE_EVENTS, RIDE_LINES
from hailgrid.sources.query_lines import parse_query_lines, read_query_lines
from hailgrid.sources.ride_files import VALID, parse_ride_lines, read_rides
from hailgrid.sources.search_index import IndexingConfig, index_documents
from hailgrid.sources.tables import (
    filter_accepted,
    new_run,
    filter_quarantined,
    read_results,
    read_table,
    replace_results,
    with_outcome,
    write_results,
)
from hailgrid.workspace import cached


def cleanse_ride_files(
    spark: SparkSession,
    files: str,
    output: str,
    city: CityGrid = CityGrid(),
    spread: bool = False,
) -> DataFrame:
    """Read gzip ride files and keep the events of rides that both start and end inside the city.

    Writes ``rides``, in which invalid lines are quarantined with their file name and validation verdict.
    """
    is_valid = col("verdict") == VALID
    lines = with_event_time(
        read_rides(spark, files, spread).filter(~is_valid | within_city(city))
    )
    written = replace_results(
        with_outcome(lines, is_valid, "line"), output, "rides", "outcome"
    )
    return filter_accepted(written).select(*RIDE.names, "event_time")


def validate_ride_lines(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Validate raw lines against the ride schema and report line counts by file and verdict.

    Writes ``report`` and ``quarantine``, which holds each invalid line unchanged.
    """
    validated = parse_ride_lines(read_table(spark, lines, RIDE_LINES)).select(
        *RIDE_LINES.names, "verdict"
    )
    tagged = with_outcome(validated, col("verdict") == VALID, "line")
    with new_run(spark, output) as run, cached(tagged):
        write_results(filter_quarantined(tagged).drop("outcome"), run, "quarantine")
        return write_results(quality.count_verdicts_per_file(tagged), run, "report")


def find_popular_places(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    threshold: int = places.POPULAR_THRESHOLD,
    indexing: IndexingConfig = IndexingConfig(),
) -> DataFrame:
    """Find grid cells whose pick-up or drop-off count reaches ``threshold`` in a sliding window.

    Writes ``places``, plus one search document per place, either to a search server or to bulk files in
    ``documents``. On a server, each run builds a new index and then points the configured name at it as an alias.
    """
    counts = places.count_events_by_place(
        read_table(spark, events, RIDE_EVENTS), city, windows
    )
    with new_run(spark, output) as run:
        popular = write_results(
            places.popular_places(counts, city, threshold), run, "places"
        )
        indexing.open(run).replace(index_documents(popular))
        return popular


def _write_queries(lines: DataFrame, run: str) -> DataFrame:
    tagged = with_outcome(parse_query_lines(lines), col("is_valid"), "line")
    return write_results(tagged, run, "queries", "outcome").drop("line", "outcome")


def ingest_point_queries(
    spark: SparkSession, query_lines: str, output: str, plain_text: bool = False
) -> DataFrame:
    """Parse "lon, lat" lines from a table or ``plain_text`` files into standing queries.

    Writes ``queries``, in which invalid lines are quarantined with their raw text.
    """
    with new_run(spark, output) as run:
        return _write_queries(
            read_query_lines(spark.read, query_lines, plain_text), run
        )


def report_nearest_taxis(
    spark: SparkSession,
    events: str,
    query_lines: str,
    output: str,
    plain_text: bool = False,
) -> DataFrame:
    """For each standing query, report every drop-off that sets a new minimum distance.

    Writes ``reports``, and ``queries`` as ``ingest_point_queries`` does.
    """
    with new_run(spark, output) as run:
        queries = _write_queries(
            read_query_lines(spark.read, query_lines, plain_text), run
        )
        return write_results(
            nearest.nearest_so_far(queries, read_table(spark, events, RIDE_EVENTS)),
            run,
            "reports",
        )


def reposition_taxis(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    threshold: int = places.POPULAR_THRESHOLD,
) -> DataFrame:
    """Recommend the nearest popular pick-up place after each drop-off. Writes ``advice``."""
    advice = nearest.find_nearest_popular_place(
        read_table(spark, events, RIDE_EVENTS), city, windows, threshold
    )
    return replace_results(advice, output, "advice")


def predict_travel_times(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    min_trips: int = 2,
) -> DataFrame:
    """Predict each ride's duration in minutes from the trips completed by its start time. Writes ``predictions``."""
    model_events = travel_time.model_events(
        read_table(spark, events, RIDE_EVENTS), city
    )
    predictions = travel_time.predict_online(model_events, min_trips=min_trips)
    return replace_results(
        predictions.select("ride_id", "predicted_minutes"), output, "predictions"
    )


def fit_travel_models(
    spark: SparkSession, events: str, output: str, city: CityGrid = CityGrid()
) -> DataFrame:
    """Fit a linear travel-time model per destination cell and direction, using all trips. Writes ``models``."""
    models = travel_time.fit_models(
        travel_time.model_events(read_table(spark, events, RIDE_EVENTS), city)
    )
    return replace_results(travel_time.get_model_coefficients(models), output, "models")


def train_city_model(
    spark: SparkSession, events: str, output: str, city: CityGrid = CityGrid()
) -> DataFrame:
    """Train a citywide travel-time model and evaluate it on later trips. Writes ``model`` and ``evaluation``."""
    training, test = split_by_time(read_table(spark, events, RIDE_EVENTS), city)
    with new_run(spark, output) as run:
        model_table = write_results(
            CityModel.train(training, city).to_table(spark), run, "model"
        )
        predictions = CityModel.from_table(model_table).predict(test)
        evaluation = predictions.select(
            "ride_id", "minutes", "baseline_minutes", "predicted_minutes"
        )
        return write_results(evaluation, run, "evaluation")


def apply_city_model(
    spark: SparkSession,
    events: str,
    model: str,
    output: str,
    city: CityGrid = CityGrid(),
) -> DataFrame:
    """Predict ride duration in minutes from start events with a saved city model. Writes ``predictions``.

    ``model`` is the output directory of ``train_city_model``.
    """
    starts = geofence_filter(read_table(spark, events, RIDE_EVENTS), city).filter(
        "is_start AND start_time IS NOT NULL"
    )
    predictions = CityModel.from_table(read_results(spark, model, "model")).predict(
        starts
    )
    return replace_results(
        predictions.select("ride_id", "predicted_minutes"), output, "predictions"
    )
