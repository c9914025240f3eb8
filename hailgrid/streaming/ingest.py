"""Streaming jobs that move ride events between files, topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from hailgrid.functions.geo import CityGrid
from hailgrid.operators.rides import geofence_filter, with_event_time
from hailgrid.schemas import RIDE_EVENTS, RIDE_MESSAGES
from hailgrid.sources.messages import rides_from_messages, rides_to_messages
from hailgrid.sources.ride_files import VALID, stream_rides
from hailgrid.sources.tables import stream_table, table_sink, with_outcome, write_batch
from hailgrid.sources.topics import Topic
from hailgrid.streaming.runtime import Run, Schedule
from hailgrid.workspace import cached


def ingest_ride_files(
    spark: SparkSession,
    files: str,
    output: str,
    schedule: Schedule = Schedule(),
    spread: bool = False,
) -> list[StreamingQuery]:
    """Ingest gzip ride files as they arrive. Appends to ``rides``, where invalid lines are quarantined."""
    lines = with_event_time(stream_rides(spark, files, schedule.max_files, spread))
    lines_with_outcome = with_outcome(lines, col("verdict") == VALID, "line")
    return Run(spark, output, schedule).start(
        table_sink(lines_with_outcome, f"{output}/rides", "outcome")
    )


def cleanse_rides(
    spark: SparkSession,
    events: str,
    output: str,
    city: CityGrid = CityGrid(),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Filter events to rides that both start and end inside the city. Appends to ``rides``."""
    city_rides = geofence_filter(
        stream_table(spark, events, RIDE_EVENTS, schedule.max_files), city
    )
    return Run(spark, output, schedule).start(
        table_sink(with_event_time(city_rides), f"{output}/rides")
    )


def publish_rides(
    spark: SparkSession,
    events: str,
    topic: Topic,
    output: str,
    city: CityGrid = CityGrid(),
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Publish events for rides within the city to a topic. ``output`` holds only the job's state."""
    city_rides = geofence_filter(
        stream_table(spark, events, RIDE_EVENTS, schedule.max_files), city
    )
    topic.create(spark)
    return Run(spark, output, schedule).start(
        rides_to_messages(city_rides).writeStream.foreachBatch(topic.publish)
    )


def publish_ride_files(
    spark: SparkSession,
    files: str,
    topic: Topic,
    output: str,
    city: CityGrid = CityGrid(),
    spread: bool = False,
    schedule: Schedule = Schedule(),
) -> list[StreamingQuery]:
    """Publish rides within the city from incoming gzip files. Appends invalid lines to ``quarantine``."""
    is_valid = col("verdict") == VALID

    def publish_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(lines):
            write_batch(
                lines.filter(~is_valid).select("file_name", "line", "verdict"),
                f"{output}/quarantine",
                batch_id,
            )
            topic.publish(
                rides_to_messages(geofence_filter(lines.filter(is_valid), city)),
                batch_id,
            )

    parsed = with_outcome(
        stream_rides(spark, files, schedule.max_files, spread), is_valid, "line"
    )
    topic.create(spark)
    return Run(spark, output, schedule).start(
        parsed.writeStream.foreachBatch(publish_batch)
    )


def read_decoded_topic(run: Run, topic: Topic) -> DataFrame:
    """Read and decode a ride topic from the earliest offset. Only invalid messages retain their ``payload``."""
    decoded = rides_from_messages(
        topic.subscribe(run.spark, run.schedule.max_files, run.schedule.max_messages)
    )
    return with_outcome(decoded, col("is_valid"), "payload")


def invalid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.filter("NOT is_valid").select(*RIDE_MESSAGES.names)


def consume_rides(
    spark: SparkSession, topic: Topic, output: str, schedule: Schedule = Schedule()
) -> list[StreamingQuery]:
    """Decode a ride topic from the earliest offset. Appends to ``rides``, where invalid messages are quarantined."""
    run = Run(spark, output, schedule)
    return run.start(
        table_sink(read_decoded_topic(run, topic), f"{output}/rides", "outcome")
    )
