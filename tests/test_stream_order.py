"""Streaming tests for lagging sources and shards, out-of-order rows, and data arriving after end of input."""

import os
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hailgrid.functions.clock import MINUTE, SlidingWindows
from hailgrid.schemas import (
    KEYED_PAIRS,
    POINT_QUERIES,
    QUERY_LINES,
    RIDE_EVENTS,
    RIDE_MESSAGES,
    TEXT_LINES,
)
from hailgrid.sources.stored_table import ChangeLog
from hailgrid.sources.topics import FolderTopic
from hailgrid.streaming import feeds, nearest, places, rides, shards
from hailgrid.streaming.order import START, Order, Progress
from tests.streams import CATCH_UP, FINISH, append_token_files, make_pickup_message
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

ROW_FACTORIES = {
    "line": (TEXT_LINES, lambda n: (n, at(n), "word")),
    "pair": (KEYED_PAIRS, lambda n: (n, at(n), f"key {n}", 1)),
    "ride": (RIDE_EVENTS, lambda n: make_pickup(n, n, taxi=n)),
}


def _write_input_rows(folder, kind: str, positions) -> str:
    schema, make_row = ROW_FACTORIES[kind]
    return append_stream_file(folder, map(make_row, positions), schema)


def _count_rows_per_output_file(output) -> dict:
    return {
        path: pq.read_metadata(path).num_rows
        for path in output.folder.glob("**/files-*/**/*.parquet")
    }


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (feeds.count_words, "line"),
        (feeds.sum_per_key, "pair"),
        (feeds.track_record_lows, "pair"),
        (places.track_popular_places, "ride"),
        (rides.drop_redeliveries, "ride"),
        (rides.pair_rides, "ride"),
        (rides.alert_on_open_rides, "ride"),
        (rides.predict_travel_times, "ride"),
    ],
)
def test_out_of_order_files_fail_job(spark, source, output, job, kind):
    for file_index in range(4):
        _write_input_rows(source, kind, [20 * file_index, 20 * file_index + 1])
        os.utime(source / f"{file_index}.parquet", (0, 100 - file_index))
    with pytest.raises(StreamingQueryException, match="landed out of order"):
        job(spark, str(source), output.path, schedule=replace(FINISH, max_files=1))
    assert not list(output.folder.glob("*/batch=1"))


def test_accept_late_processes_and_records_late_rows(spark, source, output):
    feeds.sum_per_key(
        spark,
        append_stream_file(source, [(5, at(0), "k", 1)], KEYED_PAIRS),
        output.path,
        CATCH_UP,
    )
    append_stream_file(source, [(3, at(0), "k", 10), (6, at(0), "k", 100)], KEYED_PAIRS)
    with pytest.raises(StreamingQueryException, match="accept_late"):
        feeds.sum_per_key(spark, str(source), output.path, CATCH_UP)
    feeds.sum_per_key(
        spark, str(source), output.path, replace(CATCH_UP, accept_late=True)
    )
    assert output.rows("totals", "seq", "total") == [(3, 11), (5, 1), (6, 111)]
    assert output.rows("late", "seq") == [(3,)]


@pytest.mark.parametrize(
    ("job", "kind"),
    [(feeds.count_words, "line"), (places.track_popular_places, "ride")],
)
def test_rejects_rows_after_end_of_input(spark, source, output, job, kind):
    for positions in ([0], []):
        job(
            spark,
            _write_input_rows(source, kind, positions),
            output.path,
            schedule=FINISH,
        )
    with pytest.raises(StreamingQueryException, match="after the end of the input"):
        job(
            spark, _write_input_rows(source, kind, [60]), output.path, schedule=CATCH_UP
        )


def test_processing_time_word_count_rejects_lines_after_end_of_input(
    spark, source, output
):
    feeds.count_words_by_clock(spark, str(source), output.path, schedule=FINISH)
    (source / "late.txt").write_text("too late\n")
    with pytest.raises(StreamingQueryException, match="after the end of the input"):
        feeds.count_words_by_clock(spark, str(source), output.path, schedule=CATCH_UP)


def test_slowest_source_holds_back_watermark_until_idle_timeout():
    order = Order.merging(None, None, ["a", "b"])
    progress = Progress()
    watermarks = []
    for second, max_positions in [
        (0, {"a": 5}),
        (9, {"a": 7}),
        (10, {"a": 9}),
        (11, {"b": 6}),
        (20, {"a": 30}),
        (30, {}),
    ]:
        progress = progress.advanced(
            order, max_positions, second * 10**6, idle=timedelta(seconds=10)
        )
        watermarks.append(progress.mark)
    assert watermarks == [START, START, 5, 6, 6, 30]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (feeds.tag_items, "status", "controlled"),
        (feeds.tag_items_while_listed, "controlled", True),
    ],
)
def test_data_waits_for_lagging_control_stream_even_on_tie(
    spark, source, output, job, column, expected
):
    for control, data in [([], [(5, "x"), (7, "y")]), ([(2, "x"), (6, "other")], [])]:
        job(
            spark,
            *append_token_files(source, control, data),
            output.path,
            schedule=CATCH_UP,
        )
        output.lose_last_commit()
    job(
        spark, *append_token_files(source, [(7, "y")], []), output.path, schedule=FINISH
    )
    assert [
        row for row in output.rows("tagged", "seq", column) if row[1] != "listed"
    ] == [(5, expected), (7, expected)]


def test_crash_before_watermark_commit_does_not_lose_or_duplicate_rows(
    spark, source, output, monkeypatch
):
    folders = append_token_files(source, [(1, "x"), (3, "y")], [(2, "x"), (9, "x")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ChangeLog, "append")
        feeds.tag_items_while_listed(spark, *folders, output.path, schedule=CATCH_UP)
    feeds.tag_items_while_listed(spark, *folders, output.path, schedule=FINISH)
    assert output.rows("tagged", "seq", "controlled") == [(2, True), (9, True)]


def test_idle_control_stream_does_not_block_data(spark, source, output):
    for seq in (1, 2, 3):
        feeds.tag_items(
            spark,
            *append_token_files(source, [], [(seq, "x")]),
            output.path,
            replace(CATCH_UP, idle=timedelta(0)),
        )
    assert output.rows("tagged", "seq", "status") == [(1, "accepted")]


def test_lagging_query_matches_previously_ingested_dropoffs(
    spark, source, output, tmp_path
):
    batches = [
        ([], [make_dropoff(1, 0, 5, to=point_km_north(1))], CATCH_UP),
        (
            [(1, at(0), "-74, 40.75")],
            [make_dropoff(3, 0, 6, to=point_km_north(3))],
            FINISH,
        ),
    ]
    for lines, events, schedule in batches:
        folders = append_stream_file(source, events), append_stream_file(
            tmp_path / "lines", lines, QUERY_LINES
        )
        nearest.report_nearest_taxis(spark, *folders, output.path, schedule=schedule)
    assert output.rows("reports", "query_id", "ride_id") == [(1, 1)]


def test_rider_query_stays_open_for_lagging_dropoffs(spark, source, output, tmp_path):
    batches = [
        ([(1, at(0), *CENTRE), (2, at(20), *CENTRE)], [], CATCH_UP),
        ([], [make_dropoff(7, 0, 5)], FINISH),
    ]
    for queries, events, schedule in batches:
        folders = append_stream_file(source, events), append_stream_file(
            tmp_path / "queries", queries, POINT_QUERIES
        )
        nearest.answer_rider_queries(spark, *folders, output.path, schedule=schedule)
    assert output.rows("answers", "query_id", "ride_id") == [(1, 7), (2, None)]


def test_any_event_arrival_closes_expired_windows(spark, source, output):
    events = append_stream_file(
        source,
        [
            make_pickup(1, 7),
            make_pickup(2, 0, arrived=16),
            make_pickup(3, 21, to=(0.0, 0.0)),
        ],
    )
    [query] = places.track_popular_places(
        spark, events, output.path, threshold=1, schedule=CATCH_UP
    )
    assert output.rows("places", "window_end_ms", "cnt") == [
        (epoch_ms(end), 1) for end in (10, 15, 20)
    ]
    assert query.lastProgress.numInputRows == 3


def test_lagging_shard_keeps_windows_open(spark, source, output):
    def run_job(*messages):
        topic = FolderTopic(append_stream_file(source, messages, RIDE_MESSAGES))
        places.track_popular_places_in_topic(
            spark, topic, output.path, threshold=1, shards=(0, 1), schedule=CATCH_UP
        )
        return output.rows("places", "window_end_ms", "cnt")

    assert run_job(make_pickup_message(0, 7), make_pickup_message(0, 90)) == []
    assert run_job(make_pickup_message(1, 8), make_pickup_message(1, 12)) == [
        (epoch_ms(10), 2)
    ]


@pytest.mark.parametrize(
    ("job", "kind"),
    [
        (feeds.track_record_lows, "pair"),
        (rides.track_taxi_positions, "ride"),
        (rides.alert_on_open_rides, "ride"),
    ],
)
def test_single_row_batch_writes_state_for_one_key(spark, source, output, job, kind):
    options = {"within": timedelta(days=99)} if job is rides.alert_on_open_rides else {}
    job(
        spark,
        _write_input_rows(source, kind, range(50_000)),
        output.path,
        schedule=CATCH_UP,
        **options,
    )
    counts_before = _count_rows_per_output_file(output)
    job(
        spark,
        _write_input_rows(source, kind, [50_000]),
        output.path,
        schedule=CATCH_UP,
        **options,
    )
    assert sum(counts_before.values()) == 50_000
    assert (
        sum(
            count
            for path, count in _count_rows_per_output_file(output).items()
            if path not in counts_before
        )
        == 1
    )


def test_state_stores_only_control_list_tokens(spark, source, output):
    folders = append_token_files(
        source, [(0, "x"), (1, "x"), (2, None)], [(n, f"token {n}") for n in range(100)]
    )
    [query] = feeds.tag_items(spark, *folders, output.path, FINISH)
    assert sum(_count_rows_per_output_file(output).values()) == 1
    # The 103 input rows and the end-of-input marker are each read once.
    assert query.lastProgress.numInputRows == 104


def test_slowest_shard_closes_window_and_late_events_count_as_missed(
    spark, source, output
):
    def run_job(schedule, *messages):
        topic = FolderTopic(append_stream_file(source, messages, RIDE_MESSAGES))
        windows = SlidingWindows(5 * MINUTE, 5 * MINUTE)
        shards.track_shard_progress(
            spark, topic, output.path, windows, shards=(0, 1), schedule=schedule
        )
        output.lose_last_commit()
        return collect_sorted(shards.read_shard_progress(spark, output.path))

    # The message with a null payload is synthetic test data.
    fast_shard_messages = [
        make_pickup_message(0, 1),
        make_pickup_message(0, 6),
        make_pickup_message(0, 2, published=9),
        (0, 9, at(10), None, None),
    ]
    assert run_job(CATCH_UP, *fast_shard_messages) == []
    slow_shard_messages = [
        make_pickup_message(1, 3, published=7),
        make_pickup_message(1, 7),
        make_pickup_message(1, 8),
    ]
    assert run_job(CATCH_UP, *slow_shard_messages) == [(epoch_ms(5), at(7), 1, 2, 0)]
    assert run_job(FINISH) == [
        (epoch_ms(5), at(7), 1, 2, 1),
        (epoch_ms(10), None, None, 3, 0),
    ]
    assert output.rows("quarantine", "msg_offset") == [(9,)]
