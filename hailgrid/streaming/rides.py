"""Stateful streaming jobs that track individual rides and taxis.

Events can be redelivered arbitrarily late. To deduplicate them, these jobs keep a few bytes for every ride ever
seen in Spark's state store, which should be RocksDB (see ``session``).
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hailgrid.functions.clock import elapsed, shift_timestamp
from hailgrid.functions.geo import CityGrid, is_finite_point
from hailgrid.operators import travel_time
from hailgrid.operators.deliveries import EVENT_KEY, get_first_deliveries
from hailgrid.operators.fleet import (
    POSITION_REPORT_SCHEMA,
    last_reports,
    to_position_reports,
)
from hailgrid.schemas import BOOLEAN, LONG, RIDE_EVENTS, make_schema
from hailgrid.sources.stored_table import ChangeLog, StoredTable
from hailgrid.sources.tables import stream_table, write_batch
from hailgrid.streaming.order import START, Order, is_below_watermark
from hailgrid.streaming.runtime import Batch, Run, Schedule, make_stateful_handler

MAX_RIDE_DURATION = timedelta(hours=2)

# Store deadlines as microseconds, because Parquet predicate pushdown on numbers works regardless of session config.
_ALERT_SCHEMA = make_schema(ride_id=LONG, taxi_id=LONG, deadline=LONG)


def drop_redeliveries(
    spark: SparkSession, events: str, output: str, schedule: Schedule = Schedule()
) -> list[StreamingQuery]:
    """Deduplicate each ride's START and END events, keeping the first delivery. Appends to ``events``."""

    def deduplicate_batch(batch: Batch) -> None:
        # An event is new if all its deliveries so far are in this batch.
        new_events = get_first_deliveries(batch.rows).join(
            batch.totals, [*EVENT_KEY, "deliveries"], "semi"
        )
        write_batch(new_events.select(*RIDE_EVENTS.names), f"{output}/events", batch.id)

    rides = stream_table(spark, events, RIDE_EVENTS, schedule.max_files)
    delivery_counts = rides.groupBy(*EVENT_KEY).agg(count("*").alias("deliveries"))
    return Run(spark, output, schedule).start_in_order(
        rides, Order.by_arrival(), deduplicate_batch, delivery_counts
    )


def _count_deliveries_by_type(prefix: str = "") -> list[Column]:
    return [
        count_if("is_start").alias(f"{prefix}starts"),
        count_if(~col("is_start")).alias(f"{prefix}ends"),
    ]


def _get_first_events(rides: DataFrame) -> DataFrame:
    """Return each ride's first ``start`` and ``end`` deliveries, with a delivery count for each event type."""
    delivery = struct("arrived_at", "taxi_id", "start_time", "end_time")
    start = F.min(when(col("is_start"), delivery))
    end = F.min(when(~col("is_start"), delivery))
    return rides.groupBy("ride_id").agg(
        start.alias("start"), end.alias("end"), *_count_deliveries_by_type()
    )


def _track_ride_state(
    run: Run, events: str, handler: Callable[[Batch], None]
) -> list[StreamingQuery]:
    """Call ``handler`` with incoming event keys as ``rows`` and ``_get_first_events`` of their rides as ``totals``."""
    rides = stream_table(run.spark, events, RIDE_EVENTS, run.schedule.max_files)
    return run.start_in_order(
        rides.select(*EVENT_KEY, "arrived_at"),
        Order.by_arrival(),
        handler,
        _get_first_events(rides),
    )


def _with_first_delivery_flags(
    batch_events: DataFrame, first_events: DataFrame
) -> DataFrame:
    """Add ``just_started`` and ``just_ended``, true when the ride's first START or END is in ``batch_events``."""
    joined = first_events.join(
        batch_events.groupBy("ride_id").agg(*_count_deliveries_by_type("new_")),
        "ride_id",
    )
    return joined.withColumns(
        {
            "just_started": (col("starts") > 0) & (col("starts") == col("new_starts")),
            "just_ended": (col("ends") > 0) & (col("ends") == col("new_ends")),
        }
    )


def pair_rides(
    spark: SparkSession,
    events: str,
    output: str,
    within: timedelta = MAX_RIDE_DURATION,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Join each ride's first START and first END into one trip, regardless of arrival order. Appends to ``trips``.

    The two events must arrive at most ``within`` apart.
    """

    def write_trips(batch: Batch) -> None:
        paired_rides = batch.totals.filter("starts > 0 AND ends > 0")
        newly_paired = _with_first_delivery_flags(batch.rows, paired_rides).filter(
            "just_started OR just_ended"
        )
        first_arrival = least("start.arrived_at", "end.arrived_at")
        last_arrival = greatest("start.arrived_at", "end.arrived_at")
        trips = newly_paired.filter(
            last_arrival <= shift_timestamp(first_arrival, within)
        ).select(
            "ride_id",
            "start.taxi_id",
            "start.start_time",
            "end.end_time",
            elapsed("start.start_time", "end.end_time").alias("minutes"),
            last_arrival.alias("paired_at"),
        )
        write_batch(trips, f"{output}/trips", batch.id)

    return _track_ride_state(Run(spark, output, schedule), events, write_trips)


def alert_on_open_rides(
    spark: SparkSession,
    events: str,
    output: str,
    within: timedelta = MAX_RIDE_DURATION,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Emit one alert per ride whose END has not arrived by ``within`` after its first START. Appends to ``alerts``.

    A deadline expires once any event arrives after it. A START logs its deadline and an on-time END logs a
    cancellation, so each micro-batch writes only its own rides and reads only the deadlines that just expired.
    """

    def compact_changes(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*_ALERT_SCHEMA.names).agg(
            bool_or("cancels").alias("cancels")
        )

    def is_overdue(batch: Batch) -> Column:
        # The watermark is one microsecond past the latest arrival.
        return is_below_watermark(col("deadline"), max(batch.mark - 1, START))

    def write_alerts(batch: Batch) -> None:
        deadline = unix_micros(shift_timestamp("start.arrived_at", within)).alias(
            "deadline"
        )
        ended_on_time = coalesce(
            unix_micros("end.arrived_at") <= deadline, lit(False)
        ).alias("cancels")
        has_changed = when(col("just_started"), ~ended_on_time).otherwise(
            col("just_ended") & ended_on_time
        )
        changes = _with_first_delivery_flags(batch.rows, batch.totals).filter(
            has_changed
        )
        changes = batch.cache(
            changes.select("ride_id", "start.taxi_id", deadline, ended_on_time)
        )
        expired = changes.union(
            deadline_log.changes().filter(~is_overdue(batch.before))
        ).filter(is_overdue(batch))
        alerts = (
            compact_changes(expired)
            .filter("NOT cancels")
            .withColumn("deadline", timestamp_micros("deadline"))
        )
        write_batch(alerts.drop("cancels"), f"{output}/alerts", batch.id)
        deadline_log.append(changes, lambda df: df.filter(~is_overdue(batch)))

    run = Run(spark, output, schedule)
    deadline_log = ChangeLog(
        spark,
        f"{run.state}/pending_rides",
        make_schema(_ALERT_SCHEMA, cancels=BOOLEAN),
        "deadline",
        compact_changes,
    )
    return _track_ride_state(run, events, write_alerts)


def open_positions(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(
        spark, f"{output}/positions", POSITION_REPORT_SCHEMA, "taxi_id", last_reports
    )


def track_taxi_positions(
    spark: SparkSession, events: str, output: str, schedule: Schedule = Schedule()
) -> list[StreamingQuery]:
    """Maintain each taxi's last known position and occupancy in the stored table ``positions``.

    The record with the latest event time is kept, so late events and replayed batches have no effect.
    """
    positions = open_positions(spark, output)
    reports = to_position_reports(
        stream_table(spark, events, RIDE_EVENTS, schedule.max_files)
    )
    valid_reports = reports.filter(is_finite_point("lon", "lat"))
    return Run(spark, output, schedule).start(
        valid_reports.writeStream.foreachBatch(lambda df, _: positions.append(df))
    )


def predict_travel_times(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    min_trips: int = 2,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Predict each starting ride's travel time from rides whose END arrived before it. Appends to ``predictions``.

    The models, at most one per cell and sector, are saved to ``<state>/models`` after every micro-batch.
    """
    run = Run(spark, output, schedule)

    def predict_and_train(batch: Batch, models: DataFrame) -> DataFrame:
        predictions = travel_time.predict_online(
            batch.rows, "arrived_at", models, min_trips
        )
        write_batch(
            predictions.select("ride_id", "arrived_at", "predicted_minutes"),
            f"{output}/predictions",
            batch.id,
        )
        return travel_time.fit_models(batch.rows, earlier=models)

    rides = travel_time.model_events(
        stream_table(spark, events, RIDE_EVENTS, schedule.max_files), city
    )
    state_table = StoredTable(spark, f"{run.state}/models", travel_time.MODEL_SCHEMA)
    return run.start_in_order(
        rides, Order.by_arrival(), make_stateful_handler(state_table, predict_and_train)
    )
