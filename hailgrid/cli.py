"""CLI entry point: ``python -m hailgrid <job> --option value``. Options are derived from each job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import astuple, fields, is_dataclass
from datetime import date, timedelta
from types import UnionType

from hailgrid.functions.clock import SlidingWindows
from hailgrid.functions.geo import CityGrid
from hailgrid.plans import feeds, incremental, rides
from hailgrid.queries.catalog import REPORTS, write_report
from hailgrid.session import build_session
from hailgrid.sources.search_index import IndexingConfig
from hailgrid.sources.topics import Shards, Topic
from hailgrid.streaming import feeds as live_feeds
from hailgrid.streaming import ingest, nearest, places, shards
from hailgrid.streaming import rides as live_rides
from hailgrid.streaming.runtime import Schedule, StopCondition

JOBS: dict[str, Callable] = {
    "cleanse-ride-files": rides.cleanse_ride_files,
    "validate-ride-lines": rides.validate_ride_lines,
    "popular-places": rides.find_popular_places,
    "ingest-point-queries": rides.ingest_point_queries,
    "nearest-taxi": rides.report_nearest_taxis,
    "reposition-taxis": rides.reposition_taxis,
    "predict-travel-times": rides.predict_travel_times,
    "fit-travel-models": rides.fit_travel_models,
    "train-city-model": rides.train_city_model,
    "apply-city-model": rides.apply_city_model,
    "count-words": feeds.count_words,
    "count-words-in-files": feeds.count_words_in_files,
    "running-sum": feeds.sum_per_key,
    "tag-items": feeds.tag_items,
    "summarize-control-list": feeds.summarize_control_list,
    "screen-items": feeds.screen_items,
    "report": write_report,
    "archive-rides": incremental.archive_rides,
    "upsert-rides": incremental.upsert_rides,
    "refresh-travel-models": incremental.refresh_travel_models,
    "restate-popular-places": incremental.restate_popular_places,
    "stream-ingest-ride-files": ingest.ingest_ride_files,
    "stream-cleanse-rides": ingest.cleanse_rides,
    "stream-publish-rides": ingest.publish_rides,
    "stream-publish-ride-files": ingest.publish_ride_files,
    "stream-consume-rides": ingest.consume_rides,
    "stream-popular-places": places.track_popular_places,
    "stream-popular-places-in-topic": places.track_popular_places_in_topic,
    "stream-index-ride-topic": places.index_ride_topic,
    "stream-shard-progress": shards.track_shard_progress,
    "stream-nearest-taxi": nearest.report_nearest_taxis,
    "stream-query-distances": nearest.report_query_distances,
    "stream-rider-queries": nearest.answer_rider_queries,
    "stream-predict-travel-times": live_rides.predict_travel_times,
    "stream-drop-redeliveries": live_rides.drop_redeliveries,
    "stream-pair-rides": live_rides.pair_rides,
    "stream-open-ride-alerts": live_rides.alert_on_open_rides,
    "stream-taxi-positions": live_rides.track_taxi_positions,
    "stream-count-words": live_feeds.count_words,
    "stream-count-words-by-clock": live_feeds.count_words_by_clock,
    "stream-frequent-words": live_feeds.track_frequent_words,
    "stream-running-sum": live_feeds.sum_per_key,
    "stream-record-lows": live_feeds.track_record_lows,
    "stream-tag-items": live_feeds.tag_items,
    "stream-tag-items-while-listed": live_feeds.tag_items_while_listed,
}


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


# Maps each parameter type to its argparse metavar and converter.
_OPTION_TYPES: dict[type, tuple[str | None, Callable]] = {
    str: (None, str),
    int: ("N", int),
    date: ("YYYY-MM-DD", date.fromisoformat),
    timedelta: ("SECONDS", _parse_seconds),
    CityGrid: (
        "WEST,SOUTH,EAST,NORTH",
        lambda text: CityGrid(*map(float, text.split(","))),
    ),
    SlidingWindows: (
        "LENGTH_SECONDS,SLIDE_SECONDS",
        lambda text: SlidingWindows(*map(_parse_seconds, text.split(","))),
    ),
    Shards: ("N,N,...", lambda text: tuple(map(int, text.split(",")))),
    Topic: ("FOLDER|kafka://BROKERS/NAME", Topic.at),
    StopCondition: ("|".join(choice.value for choice in StopCondition), StopCondition),
}

# Dataclass parameters that are flattened into one option per field.
_OPTION_GROUPS = {"indexing": IndexingConfig, "schedule": Schedule}

_OPTION_HELP = {
    "events": "Parquet files of ride events",
    "files": "folder of text files",
    "lines": "Parquet files of recorded lines",
    "query_lines": "Parquet files of typed queries",
    "plain_text": "the typed queries are text files with one query per line",
    "point_queries": "Parquet files of rider queries",
    "pairs": "Parquet files of keyed amounts",
    "control": "Parquet files of tokens to list",
    "data": "Parquet files of tokens to check",
    "topic": "topic of ride messages",
    "model": "output folder of train-city-model",
    "summary": "output folder of summarize-control-list",
    "name": "one of the reports below",
    "data_dir": "folder that holds each feed as <feed>.parquet",
    "output": "folder for the job's tables",
    "index_url": "search hosts to send documents to, separated by commas",
    "documents_per_request": "most documents in one request to a search host",
    "index_name": "name of the search index",
    "typed_index": "name the mapping type in index requests, for old servers",
    "city": "the city box in degrees; write --city=... if it begins with a minus sign",
    "windows": "sliding windows",
    "window": "length of a window",
    "delay": "how long after its end a window still takes events",
    "threshold": "fewest events that make a place popular",
    "min_trips": "fewest trips that a model predicts from",
    "within": "longest time between the arrivals of a ride's two events",
    "open_for": "how long a query stays open",
    "lifetime": "how long a listing stays in force",
    "one_in": "report words that make up one in this many",
    "day": "load only the events that arrived on this UTC day",
    "until": "run live, stop once caught up, or stop and close all that is open",
    "state": "folder for read positions and state; default: <output>/state",
    "max_files": "most files of each folder in a micro-batch, oldest first",
    "max_messages": "most Kafka messages in a micro-batch",
    "interval": "time between the micro-batches of a live run",
    "disorder": "how long windows wait for rows that land out of arrival order",
    "idle": "how long a feed or shard that brings nothing holds the others back",
    "accept_late": "go on when rows land too late for what was written, and copy them to the table late",
    "shards": "shards to wait for even before their first message",
    "spread": "deal the lines out to all tasks; for fewer gzip files than cores",
}


def _format_option_value(value: object) -> str:
    if is_dataclass(value):
        return ",".join(map(_format_option_value, astuple(value)))
    return (
        f"{value.total_seconds():g}"
        if isinstance(value, timedelta)
        else str(getattr(value, "value", value))
    )


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        param_type = parameter.annotation
        if name in _OPTION_GROUPS:
            _add_options(parser, param_type)
        elif param_type is bool:
            parser.add_argument(flag, action="store_true", help=_OPTION_HELP[name])
        elif name != "spark":
            metavar, converter = _OPTION_TYPES[
                (
                    param_type.__args__[0]
                    if isinstance(param_type, UnionType)
                    else param_type
                )
            ]
            required = parameter.default is parameter.empty
            default = None if required else parameter.default
            help_text = _OPTION_HELP[name] + (
                ""
                if default in (None, ())
                else f"; default: {_format_option_value(default)}"
            )
            parser.add_argument(
                flag,
                type=converter,
                metavar=metavar,
                required=required,
                default=default,
                help=help_text,
            )


def parse_command(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Parse the command line into a job function and its keyword arguments, excluding the Spark session."""
    parser = argparse.ArgumentParser(
        prog="hailgrid", description="Run one batch or streaming job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    formatter = argparse.RawDescriptionHelpFormatter
    for name, job in JOBS.items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc, formatter_class=formatter
        )
        _add_options(subparser, job)
    subparsers.choices["report"].epilog = "\n".join(
        f"{name:28}{report.__doc__}" for name, report in REPORTS.items()
    )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    for name, group in _OPTION_GROUPS.items():
        if name in inspect.signature(job).parameters:
            options[name] = group(
                **{field.name: options.pop(field.name) for field in fields(group)}
            )
    return job, options


def main(argv: Sequence[str] | None = None) -> None:
    job, options = parse_command(argv)
    spark = build_session()
    job(spark, **options)
    if "schedule" in options and options["schedule"].until is StopCondition.STOPPED:
        spark.streams.awaitAnyTermination()
