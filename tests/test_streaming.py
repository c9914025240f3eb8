"""Tests for streaming jobs on small inputs. Each run restarts the job from its persisted state only."""

import gzip
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from hailgrid.operators.rides import with_event_time
from hailgrid.operators.windows import sliding_count, tumbling_sum
from hailgrid.schemas import (
    KEYED_PAIRS,
    POINT_QUERIES,
    QUERY_LINES,
    RIDE_EVENTS,
    RIDE_MESSAGES,
    TEXT_LINES,
    TOKEN_ITEMS,
)
from hailgrid.sources.stored_table import StoredTable
from hailgrid.sources.tables import stream_table, table_sink
from hailgrid.sources.topics import FolderTopic
from hailgrid.streaming import feeds, ingest, nearest, places, rides
from hailgrid.streaming.runtime import Run, Schedule, StopCondition
from tests.streams import CATCH_UP, FINISH, JobOutput, append_token_files
from tests.support import (
    CENTRE,
    at,
    make_dropoff,
    epoch_ms,
    point_km_north,
    append_stream_file,
    make_pickup,
    collect_sorted,
)


def _write_gzip_input(folder: Path, name: str, *lines: str) -> str:
    (folder / name).write_bytes(gzip.compress("\n".join(lines).encode()))
    return str(folder)


def _make_pickup_line(minute: int) -> str:
    return f"1,1,START,2024-01-01 00:{minute:02}:00,,-74,40.75,-74,40.75"


def test_ingest_processes_each_file_once_regardless_of_age(spark, source, output):
    # The malformed line is synthetic test data.
    ingest.ingest_ride_files(
        spark,
        _write_gzip_input(source, "b.csv.gz", _make_pickup_line(0), "junk"),
        output.path,
        CATCH_UP,
    )
    output.lose_last_commit()
    _write_gzip_input(source, "a.csv.gz", _make_pickup_line(0), _make_pickup_line(0))
    os.utime(source / "a.csv.gz", (0, 0))
    for _ in range(2):
        ingest.ingest_ride_files(spark, str(source), output.path, CATCH_UP)
    expected = [
        ("a.csv.gz", 1, None),
        ("a.csv.gz", 1, None),
        ("b.csv.gz", None, "junk"),
        ("b.csv.gz", 1, None),
    ]
    assert output.rows("rides", "file_name", "ride_id", "line") == expected


def test_repartitioned_gzip_file_is_decompressed_once_and_parsed_in_parallel(
    spark, source, output
):
    _write_gzip_input(source, "small.csv.gz", _make_pickup_line(0))
    _write_gzip_input(
        source, "large.csv.gz", *(_make_pickup_line(n % 60) for n in range(999))
    )
    [query] = ingest.ingest_ride_files(
        spark, str(source), output.path, CATCH_UP, spread=True
    )
    assert query.lastProgress.numInputRows == len(output.rows("rides")) == 1000
    part_files = list(output.folder.glob("rides/outcome=accepted/part-*"))
    assert len(part_files) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_cleansing_keeps_late_events_and_null_event_times(spark, source, output):
    for events in (
        [make_pickup(1, 500), make_pickup(2, 500, to=(0.0, 0.0))],
        [make_pickup(3, 0), make_pickup(4, None, arrived=501)],
    ):
        ingest.cleanse_rides(
            spark, append_stream_file(source, events), output.path, schedule=CATCH_UP
        )
    assert output.rows("rides", "ride_id", "event_time") == [
        (1, at(500)),
        (3, at(0)),
        (4, None),
    ]


def test_published_rides_are_consumed_once_with_distinct_offsets(
    spark, source, output, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    for events in (
        [make_pickup(1, 0), make_pickup(1, 0), make_pickup(2, 0, to=(0.0, 0.0))],
        [make_dropoff(1, 0, 9)],
    ):
        ingest.publish_rides(
            spark,
            append_stream_file(source, events),
            topic,
            str(tmp_path / "publisher"),
            schedule=CATCH_UP,
        )
        ingest.consume_rides(spark, topic, output.path, CATCH_UP)
    assert output.rows("rides", "ride_id", "end_time") == [
        (1, None),
        (1, None),
        (1, at(9)),
    ]
    assert len(set(output.rows("rides", "shard", "msg_offset"))) == 3


def test_two_publishers_share_topic_and_replay_is_idempotent(
    spark, source, output, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    events = append_stream_file(source, [make_pickup(1, 0)])
    for name in ("one", "other", "one"):
        publisher = JobOutput(spark, tmp_path / name)
        ingest.publish_rides(spark, events, topic, publisher.path, schedule=CATCH_UP)
        publisher.lose_last_commit()
    ingest.consume_rides(spark, topic, output.path, CATCH_UP)
    assert output.rows("rides", "ride_id") == [(1,), (1,)]


def test_window_is_emitted_once_when_closed_by_arrival_time(spark, source, output):
    def run_job(events, schedule):
        places.track_popular_places(
            spark,
            append_stream_file(source, events),
            output.path,
            threshold=2,
            schedule=schedule,
        )
        return output.rows("places", "window_end_ms", "cnt")

    future_dated_event = make_pickup(9, 5000, arrived=8)
    assert (
        run_job(
            [make_pickup(1, 7), make_pickup(2, 7, arrived=10.99), future_dated_event],
            CATCH_UP,
        )
        == []
    )
    assert run_job([make_pickup(3, 7, arrived=11)], CATCH_UP) == [(epoch_ms(10), 2)]
    output.lose_last_commit()
    closed_windows = run_job([], FINISH)
    assert closed_windows == [(epoch_ms(10), 2), (epoch_ms(15), 3), (epoch_ms(20), 3)]
    assert output.documents() == [(str(end), str(cnt)) for end, cnt in closed_windows]


def test_popular_places_from_topic_quarantines_invalid_messages(spark, source, output):
    coordinates = '"start_lon":-74,"start_lat":40.75,"end_lon":-74,"end_lat":40.75'
    payload = f'{{"ride_id":1,"taxi_id":1,"is_start":true,"start_time":{epoch_ms(7)},{coordinates}}}'.encode()
    # The truncated payload is synthetic test data.
    messages = [(0, 0, at(16), None, payload), (0, 1, at(16), None, payload[:9])]
    topic = FolderTopic(append_stream_file(source, messages, RIDE_MESSAGES))
    places.track_popular_places_in_topic(
        spark, topic, output.path, threshold=1, schedule=FINISH
    )
    assert output.rows("places", "window_end_ms", "cnt") == [(epoch_ms(20), 1)]
    assert output.rows("quarantine", "msg_offset", "payload") == [(1, payload[:9])]


def test_out_of_order_files_are_indexed_via_topic(spark, source, output, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    publisher_output = JobOutput(spark, tmp_path / "cleanser")
    # The malformed line is synthetic test data.
    files = {
        "later.csv.gz": [_make_pickup_line(12), _make_pickup_line(12), "junk"],
        "earlier.csv.gz": [_make_pickup_line(0)],
    }
    for name, lines in files.items():
        folder = _write_gzip_input(source, name, *lines)
        [publisher] = ingest.publish_ride_files(
            spark, folder, topic, publisher_output.path, schedule=CATCH_UP
        )
        assert publisher.lastProgress.numInputRows == len(lines)
        places.index_ride_topic(
            spark, topic, output.path, threshold=2, schedule=CATCH_UP
        )
    assert output.documents() == [
        (str(epoch_ms(end)), cnt) for end, cnt in [(15, "3"), (20, "2"), (25, "2")]
    ]
    assert publisher_output.rows("quarantine", "file_name", "line") == [
        ("later.csv.gz", "junk")
    ]


def test_continuous_queries_retain_minimum_distance(spark, source, output, tmp_path):
    batches = [
        (
            [(1, at(0), "-74, 40.75"), (9, at(0), "nowhere")],
            [make_dropoff(1, 0, 1, to=point_km_north(2))],
        ),
        (
            [(2, at(5), "-74, 40.75")],
            [
                make_dropoff(2, 0, 1, to=point_km_north(3), arrived=5),
                make_dropoff(3, 0, 6, to=point_km_north(1)),
            ],
        ),
    ]
    for (lines, events), schedule in zip(batches, (CATCH_UP, FINISH), strict=True):
        folders = append_stream_file(source, events), append_stream_file(
            tmp_path / "lines", lines, QUERY_LINES
        )
        nearest.report_nearest_taxis(spark, *folders, output.path, schedule=schedule)
        output.lose_last_commit()
    assert output.rows("reports", "query_id", "ride_id") == [
        (1, 1),
        (1, 3),
        (2, 2),
        (2, 3),
    ]
    assert output.rows("quarantine", "line") == [("nowhere",)]


def test_new_query_reports_distances_only_for_later_arrivals(
    spark, source, output, tmp_path
):
    for n in (1, 2):
        lines = append_stream_file(
            tmp_path / "lines", [(n, at(0), "-74, 40.75")], QUERY_LINES
        )
        nearest.report_query_distances(
            spark,
            append_stream_file(source, [make_dropoff(n, 0, n)]),
            lines,
            output.path,
            schedule=CATCH_UP,
        )
    assert output.rows("distances", "query_id", "ride_id", "km") == [
        (1, 1, 0),
        (1, 2, 0),
        (2, 2, 0),
    ]


def test_rider_queries_are_answered_once_and_evicted(spark, source, output, tmp_path):
    def run_job(queries, events, schedule):
        folders = append_stream_file(source, events), append_stream_file(
            tmp_path / "queries", queries, POINT_QUERIES
        )
        nearest.answer_rider_queries(spark, *folders, output.path, schedule=schedule)
        return output.rows("answers", "query_id", "ride_id")

    events = [
        make_dropoff(1, 0, 14, to=point_km_north(2)),
        make_dropoff(2, 0, 15, to=point_km_north(1)),
    ]
    assert run_job([(1, at(0), *CENTRE), (2, at(10), *CENTRE)], events, CATCH_UP) == []
    assert run_job([(3, at(30), *CENTRE)], [], CATCH_UP) == [(1, 1)]
    assert run_job([], [make_dropoff(3, 0, 20, to=point_km_north(1))], FINISH) == [
        (1, 1),
        (2, 2),
        (3, None),
    ]


def test_models_train_on_each_trip_once_across_restarts(spark, source, output):
    batches = [
        [
            make_dropoff(1, 0, 5, origin=point_km_north(1)),
            make_dropoff(2, 0, 9, origin=point_km_north(2)),
        ],
        [
            make_dropoff(3, 0, 7, origin=point_km_north(2), arrived=20),
            make_pickup(4, 20, origin=point_km_north(3.4)),
        ],
        [make_pickup(5, 21, origin=point_km_north(3.5))],
    ]
    for events in batches:
        rides.predict_travel_times(
            spark, append_stream_file(source, events), output.path, schedule=CATCH_UP
        )
        output.lose_last_commit()
    assert output.rows("predictions", "ride_id", "predicted_minutes") == [
        (4, 14),
        (5, 12),
    ]


def test_rejects_state_inconsistent_with_checkpoint(spark, source, output):
    manifest = output.folder / "state/models/manifest-0000000001"
    manifest.parent.mkdir(parents=True)
    manifest.write_text('{"parts": {}, "notes": {"batch_id": 41}}\n')
    with pytest.raises(StreamingQueryException, match="is at batch 41"):
        rides.predict_travel_times(
            spark,
            append_stream_file(source, [make_pickup(1, 0)]),
            output.path,
            schedule=CATCH_UP,
        )


def test_deduplicates_redeliveries_regardless_of_lateness(spark, source, output):
    for events in (
        [make_pickup(1, 0, taxi=2), make_pickup(1, 0, taxi=1)],
        [make_pickup(1, 10**6, taxi=0), make_dropoff(1, 0, 10**6)],
    ):
        rides.drop_redeliveries(
            spark, append_stream_file(source, events), output.path, CATCH_UP
        )
        output.lose_last_commit()
    assert output.rows("events", "is_start", "taxi_id", "arrived_at") == [
        (False, 1, at(10**6)),
        (True, 1, at(0)),
    ]


def test_pairs_ride_events_once_in_either_order_within_two_hours(spark, source, output):
    batches = [
        [
            make_pickup(1, 0),
            make_dropoff(2, -9, 0),
            make_pickup(3, 0),
            make_pickup(4, 0),
            make_dropoff(4, 0, 1),
        ],
        [
            make_dropoff(1, 0, 120),
            make_pickup(2, -9, arrived=5),
            make_dropoff(3, 0, 121),
            make_pickup(3, 100),
            make_dropoff(4, 0, 2),
        ],
    ]
    for events in batches:
        rides.pair_rides(
            spark, append_stream_file(source, events), output.path, schedule=CATCH_UP
        )
    assert output.rows("trips", "ride_id", "minutes", "paired_at") == [
        (1, 120, at(120)),
        (2, 9, at(5)),
        (4, 1, at(1)),
    ]


def test_open_ride_emits_one_alert_after_deadline(spark, source, output):
    def run_job(*events):
        rides.alert_on_open_rides(
            spark, append_stream_file(source, events), output.path, schedule=CATCH_UP
        )
        return output.rows("alerts", "ride_id", "deadline")

    assert (
        run_job(
            make_pickup(1, 0),
            make_pickup(2, 0),
            make_pickup(3, 1),
            make_dropoff(4, 0, 2),
            make_dropoff(2, 0, 120),
        )
        == []
    )
    assert run_job(
        make_dropoff(1, 0, 121), make_dropoff(3, 1, 121), make_pickup(4, 121)
    ) == [(1, at(120))]
    assert run_job(make_pickup(1, 130), make_pickup(5, 900)) == [(1, at(120))]


def test_late_event_does_not_overwrite_taxi_position(spark, source, output):
    batches = [
        [make_pickup(1, 10), make_pickup(2, 10, taxi=2)],
        [make_dropoff(0, 0, 9, arrived=20), make_dropoff(2, 10, 20, taxi=2)],
    ]
    for events in batches:
        rides.track_taxi_positions(
            spark, append_stream_file(source, events), output.path, CATCH_UP
        )
    positions = rides.open_positions(spark, output.path).read()
    assert collect_sorted(positions, "taxi_id", "ride_id", "occupied") == [
        (1, 1, True),
        (2, 2, False),
    ]


def test_rate_limited_word_count_closes_final_window_only_after_last_file(
    spark, source, output
):
    for second, line in [(0, "a b a"), (4.999, "a"), (5, "a")]:
        append_stream_file(source, [(0, at(seconds=second), line)], TEXT_LINES)
        time.sleep(0.02)
    feeds.count_words(
        spark,
        str(source),
        output.path,
        schedule=Schedule(StopCondition.END_OF_INPUT, max_files=1),
    )
    expected = [
        ("a", epoch_ms(seconds=5), 3),
        ("a", epoch_ms(seconds=10), 1),
        ("b", epoch_ms(seconds=5), 1),
    ]
    assert output.rows("counts", "word", "window_end_ms", "cnt") == expected


def test_window_includes_out_of_order_rows_within_watermark_delay(
    spark, source, output
):
    schedule = Schedule(StopCondition.CAUGHT_UP, disorder=timedelta(seconds=3))
    for seconds in ([0, 7], [4, 8]):
        lines = append_stream_file(
            source, [(0, at(seconds=second), "a") for second in seconds], TEXT_LINES
        )
        feeds.count_words(spark, lines, output.path, schedule=schedule)
    assert output.rows("counts", "window_end_ms", "cnt") == [(epoch_ms(seconds=5), 2)]


def test_processing_time_window_closes_while_source_is_idle(spark, source, output):
    (source / "lines.txt").write_text("to be or not to be\n")
    started_ms = time.time() * 1000
    [query] = feeds.count_words_by_clock(
        spark, str(source), output.path, timedelta(seconds=1)
    )
    try:
        counts, deadline = [], time.monotonic() + 120
        while (
            not counts and time.monotonic() < deadline and not query.awaitTermination(1)
        ):
            counts = (
                output.rows("counts", "word", "cnt", "window_end_ms")
                if query.lastProgress
                else []
            )
    finally:
        query.stop()
    assert [row[:2] for row in counts] == [("be", 2), ("not", 1), ("or", 1), ("to", 2)]
    assert all(started_ms < row[2] <= time.time() * 1000 for row in counts)

    (source / "more.txt").write_text("so\n")
    feeds.count_words_by_clock(
        spark, str(source), output.path, timedelta(seconds=1), FINISH
    )
    assert output.rows("counts", "word", "cnt") == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("so", 1),
        ("to", 2),
    ]


def test_frequent_words_are_retained_when_rare_words_overflow_sketch(
    spark, source, output
):
    for line in (
        "early " * 300,
        " ".join(f"rare{n}" for n in range(1400)) + " late" * 300,
    ):
        feeds.track_frequent_words(
            spark,
            append_stream_file(source, [(0, at(0), line)], TEXT_LINES),
            output.path,
            10,
            CATCH_UP,
        )
    actual = collect_sorted(feeds.open_frequent_words(spark, output.path).read())
    assert actual == [
        (word, pytest.approx(300, abs=50), 2000) for word in ("early", "late")
    ]


def test_running_sums_persist_across_restarts(spark, source, output):
    for pairs in (
        [(1, "odd"), (2, "even"), (3, "odd"), (4, "even"), (5, None)],
        [(6, None), (7, "odd")],
    ):
        folder = append_stream_file(
            source, [(n, at(0), key, n) for n, key in pairs], KEYED_PAIRS
        )
        feeds.sum_per_key(spark, folder, output.path, CATCH_UP)
        output.lose_last_commit()
    assert [total for _, total in output.rows("totals", "seq", "total")] == [
        1,
        2,
        4,
        6,
        5,
        11,
        11,
    ]


def test_record_lows_persist_across_restarts(spark, source, output):
    for pairs in (
        [(2, "a", 5), (1, "a", 5), (3, None, 0)],
        [(4, "a", 5), (5, "a", None), (6, "a", -1), (7, "", 9)],
    ):
        folder = append_stream_file(
            source,
            [(seq, at(0), key, amount) for seq, key, amount in pairs],
            KEYED_PAIRS,
        )
        feeds.track_record_lows(spark, folder, output.path, CATCH_UP)
    actual = output.rows("records", "seq", "pair_key", "amount", "previous_best")
    assert actual == [
        (1, "a", 5, None),
        (3, None, 0, None),
        (6, "a", -1, 5),
        (7, "", 9, None),
    ]


def test_control_list_persists_across_restarts(spark, source, output):
    for batch in (
        ([(2, "x")], [(1, "x")]),
        ([(4, "y")], [(3, "y"), (4, "y"), (5, "x")]),
    ):
        feeds.tag_items(
            spark, *append_token_files(source, *batch), output.path, CATCH_UP
        )
    feeds.tag_items(spark, *append_token_files(source, [], []), output.path, FINISH)
    expected = [
        "accepted x",
        "listed control: x",
        "accepted y",
        "controlled: y",
        "listed control: y",
        "controlled: x",
    ]
    assert [
        message for _, message in output.rows("tagged", "seq", "message")
    ] == expected


def test_control_list_entries_expire_unless_renewed(spark, source, output):
    first_batch = [(0, "x"), (0, "y"), (30, "y")], [(0, "x")]
    for batch in (
        first_batch,
        ([(62, "z")], [(59, "x"), (60, "x"), (61, "y"), (62, "z")]),
    ):
        feeds.tag_items_while_listed(
            spark, *append_token_files(source, *batch), output.path, schedule=CATCH_UP
        )
    assert output.rows("tagged", "seq", "listed_at") == [
        (0, at(0)),
        (59, at(0)),
        (60, None),
        (61, at(0.5)),
    ]
    state_df = StoredTable(spark, f"{output.path}/state/listings", TOKEN_ITEMS).read()
    assert collect_sorted(state_df, "token") == [("y",)]


def test_window_operators_respect_event_time_watermark(spark, source, output):
    events = stream_table(
        spark,
        append_stream_file(
            source, [make_pickup(1, 7), make_pickup(2, 9), make_pickup(3, 15.9)]
        ),
        RIDE_EVENTS,
    )
    watermarked_events = with_event_time(events, timedelta(seconds=60))
    counts = sliding_count(watermarked_events, ["is_start"], "event_time")
    sums = tumbling_sum(
        watermarked_events, ["is_start"], "event_time", "ride_id", timedelta(minutes=5)
    )
    run = Run(spark, output.path, CATCH_UP)
    run.start(
        table_sink(counts, f"{output.path}/counts"),
        sums=table_sink(sums, f"{output.path}/sums"),
    )
    assert output.rows("counts") == [(True, epoch_ms(10), 2)]
    assert output.rows("sums") == [(True, epoch_ms(10), 2, 3)]


def test_reads_queries_from_plain_text_files(spark, source, output, tmp_path):
    query_file = tmp_path / "typed/queries.txt"
    query_file.parent.mkdir()
    query_file.write_text("-74, 40.75\n")
    os.utime(query_file, (0, at(5).timestamp()))
    events = append_stream_file(
        source, [make_dropoff(1, 0, 4), make_dropoff(2, 0, 5, to=point_km_north(1))]
    )
    nearest.report_nearest_taxis(
        spark,
        events,
        str(query_file.parent),
        output.path,
        plain_text=True,
        schedule=FINISH,
    )
    assert output.rows("reports", "ride_id") == [(2,)]


def test_rejects_existing_output_without_saved_state(spark, source, output):
    (output.folder / "rides").mkdir(parents=True)
    with pytest.raises(ValueError, match="no state to resume from"):
        ingest.cleanse_rides(spark, str(source), output.path, schedule=CATCH_UP)
