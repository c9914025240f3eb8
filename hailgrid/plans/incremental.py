"""Incremental load jobs that keep stored tables up to date. An interrupted load is safe to rerun."""

from collections.abc import Iterator
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_millis,
    unix_micros,
)

from hailgrid.functions.clock import SlidingWindows, is_on_utc_day, utc_day
from hailgrid.functions.geo import CityGrid
from hailgrid.operators import deliveries, places, travel_time
from hailgrid.operators.rides import with_event_time
from hailgrid.operators.windows import ALLOWED_DELAY, threshold_counts
from hailgrid.schemas import BOOLEAN, DATE, INT, LONG, RIDE_EVENTS, make_schema
from hailgrid.sources.loads import register_file_loads
from hailgrid.sources.search_index import IndexingConfig, SearchIndex, index_documents
from hailgrid.sources.stored_table import StoredTable
from hailgrid.sources.tables import read_table


class _Extent(NamedTuple):
    """A day's event count and its first and last arrival times, in epoch microseconds."""

    events: int
    first: int
    last: int

    def extends(self, previous: "_Extent") -> bool:
        return (
            self.events > previous.events
            and self.first <= previous.first
            and self.last >= previous.last
        )


def _iter_daily_loads(
    spark: SparkSession, events: str, day: date | None
) -> Iterator[tuple[date, _Extent, DataFrame]]:
    """Yield the date, extent and events of each UTC arrival day in order, or only of ``day`` if given."""
    events_df = read_table(spark, events, RIDE_EVENTS)
    arrival_micros = unix_micros("arrived_at")
    by_day = events_df.filter(
        is_on_utc_day("arrived_at", day) if day else lit(True)
    ).groupBy(utc_day("arrived_at"))
    for load_day, *extent in sorted(
        by_day.agg(count("*"), F.min(arrival_micros), F.max(arrival_micros)).collect()
    ):
        yield load_day, _Extent(*extent), events_df.filter(
            is_on_utc_day("arrived_at", load_day)
        )


def open_archive(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/archive",
        make_schema(RIDE_EVENTS, event_day=DATE),
        col("event_day"),
    )


def archive_rides(
    spark: SparkSession, events: str, output: str, day: date | None = None
) -> DataFrame:
    """Upsert the events that arrived on ``day`` (default: all days) into ``archive``, keeping their latest versions.

    The table is partitioned by event day. Late events go to the partition for their event day, and an event whose
    day changes is removed from its old partition. Loads can run in any order.
    """

    def with_event_day(df: DataFrame) -> DataFrame:
        return with_event_time(df).withColumn("event_day", utc_day("event_time"))

    archive = open_archive(spark, output)
    for _, _, batch in _iter_daily_loads(spark, events, day):
        archive.merge(
            with_event_day(batch),
            lambda df: with_event_day(deliveries.get_latest_deliveries(df)),
            moving_key="ride_id",
        )
    return archive.read()


def open_ride_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(
        spark,
        f"{output}/current_rides",
        deliveries.RIDE_ROW_SCHEMA,
        utc_day("updated_at"),
    )


def upsert_rides(
    spark: SparkSession, events: str, output: str, day: date | None = None
) -> DataFrame:
    """Upsert the START and END events that arrived on ``day`` (default: all days) into ``current_rides``.

    The table has one row per ride and is partitioned by last update day, so a load does not rewrite partitions
    whose rides are no longer changing. Loads can run in any order.
    """
    rides = open_ride_table(spark, output)
    for _, _, batch in _iter_daily_loads(spark, events, day):
        rides.merge(
            deliveries.to_ride_rows(batch),
            deliveries.merge_ride_rows,
            moving_key="ride_id",
        )
    return rides.read().drop("source_event")


def open_model_versions(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of model snapshots, one per ``load_day``. ``read(["2024-04-08"])`` returns one version."""
    schema = make_schema(travel_time.MODEL_SCHEMA, changed=BOOLEAN, load_day=DATE)
    return StoredTable(spark, f"{output}/model_versions", schema, col("load_day"))


def refresh_travel_models(
    spark: SparkSession,
    events: str,
    output: str,
    day: date | None = None,
    city: CityGrid = CityGrid(),
) -> DataFrame:
    """Update the travel-time models in ``model_versions`` with arrivals on ``day`` (default: all days in order).

    Each version is built from only the previous version and that day's trips. Days already loaded are skipped, but
    the latest is rebuilt if more of its events have landed. Any other change to a loaded day is an error. Returns
    each model's coefficients for every day on which it changed.
    """
    versions = open_model_versions(spark, output)
    for load_day, extent, batch in _iter_daily_loads(spark, events, day):
        partition = load_day.isoformat()
        loaded = {
            loaded_day: _Extent(*values)
            for loaded_day, values in versions.notes.get("days", {}).items()
        }
        if loaded.get(partition) == extent:
            continue
        if partition < max(loaded, default=partition):
            raise ValueError(
                f"cannot load {partition} after {max(loaded)}: later versions would lack its trips"
            )
        if partition in loaded and not extent.extends(loaded[partition]):
            raise ValueError(
                f"cannot build {partition} again: {events} lacks events of that day that were loaded before"
            )
        previous_models = versions.read(sorted(loaded.keys() - {partition})[-1:])
        models = travel_time.fit_models(
            travel_time.model_events(batch, city), previous_models
        )
        versions.replace(
            models.withColumn("load_day", lit(load_day)),
            [partition],
            days=loaded | {partition: extent},
        )
    return travel_time.get_model_coefficients(
        versions.read().filter("changed"), "load_day"
    )


class PlaceCounts:
    """Stored counts for every cell and window, popular or not, and the search documents derived from them."""

    _KEY = (*places.PLACE_KEY, "window_end_ms")
    _SCHEMA = make_schema(
        cell=INT,
        is_start=BOOLEAN,
        window_end_ms=LONG,
        on_time_cnt=LONG,
        cnt=LONG,
        version=LONG,
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        index: SearchIndex,
        city: CityGrid,
        threshold: int,
    ):
        window_day = utc_day(timestamp_millis("window_end_ms"))
        self.table = StoredTable(
            spark, f"{output}/place_counts", self._SCHEMA, window_day
        )
        self.index = index
        self.city = city
        self.threshold = threshold

    @property
    def version(self) -> int:
        """The number of batches added so far."""
        return self.table.notes.get("version", 0)

    def add(self, windowed_events: DataFrame) -> None:
        """Merge the output of ``places.assign_windows`` into the counts and reindex the places that changed."""
        counts = windowed_events.groupBy(*self._KEY).agg(
            count_if("on_time").alias("on_time_cnt"), count("*").alias("cnt")
        )
        version = self.version + 1
        self.table.merge(
            counts.withColumn("version", lit(version).cast("long")),
            self._summed,
            version=version,
        )
        self.publish()

    def restated(self) -> DataFrame:
        """Return the popular places whose counts were increased by late events.

        ``newly_popular`` flags those whose on-time count was below the threshold.
        """
        restated_counts = (
            threshold_counts(self.table.read(), self.threshold)
            .filter("cnt > on_time_cnt")
            .drop("version")
        )
        return restated_counts.withColumn(
            "newly_popular", col("on_time_cnt") < self.threshold
        )

    def _summed(self, counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("on_time_cnt", "cnt"))
        return counts.groupBy(*self._KEY).agg(
            *totals, F.max("version").alias("version")
        )

    def publish(self) -> None:
        """Index the popular places changed in the latest version, unless it is already marked as published."""
        if self.table.notes.get("published", 0) < self.version:
            changed = self.table.read().filter(col("version") == self.version)
            self.index.write(
                index_documents(
                    places.popular_places(changed, self.city, self.threshold)
                ),
                self.version,
            )
            self.table.annotate(published=self.version)


def restate_popular_places(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    windows: SlidingWindows = SlidingWindows(),
    delay: timedelta = ALLOWED_DELAY,
    threshold: int = places.POPULAR_THRESHOLD,
    indexing: IndexingConfig = IndexingConfig(),
) -> DataFrame:
    """Store the on-time window counts, merge in late events, and reindex the affected places.

    Writes ``place_counts`` and search documents. Each event file is counted exactly once, regardless of when it
    lands or how its directory path is written.
    """
    counts = PlaceCounts(spark, output, indexing.open(output), city, threshold)
    counts.publish()
    steps = [
        (files, on_time)
        for files in register_file_loads(spark, events, f"{output}/loads")
        for on_time in (True, False)
    ]
    for files, on_time in steps[counts.version :]:
        windowed_events = places.assign_windows(
            spark.read.schema(RIDE_EVENTS).parquet(*files), city, windows, delay
        )
        counts.add(windowed_events.filter(col("on_time") == on_time))
    return counts.restated()
