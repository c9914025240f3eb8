"""Tests for batch job outputs, reruns, failure recovery and query plans."""

import gzip
import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from hailgrid import cli
from hailgrid.functions.clock import MINUTE, SlidingWindows
from hailgrid.functions.geo import CityGrid
from hailgrid.plans import incremental, rides
from hailgrid.queries import feeds, nearest, places
from hailgrid.queries import rides as statements
from hailgrid.schemas import LONG, QUERY_LINES, make_schema
from hailgrid.sources.ride_files import read_rides
from hailgrid.sources.search_index import BulkFiles, IndexingConfig
from hailgrid.sources.stored_table import ChangeLog, StoredTable
from hailgrid.sources.tables import (
    feed_path,
    new_run,
    filter_quarantined,
    read_results,
    replace_results,
    write_results,
)
from hailgrid.streaming.runtime import Schedule, StopCondition
from hailgrid.workspace import Folder, IterationCheckpoint, materialize, new_scratch_dir
from tests.support import (
    assert_same_rows,
    at,
    make_dropoff,
    run_duckdb_query,
    point_km_north,
    append_stream_file,
    make_pickup,
    collect_sorted,
    write_rows,
)

MINUTES_PER_DAY = 24 * 60
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))


def _simulate_crash(*_):
    raise OSError("made-up crash")


def test_cleansing_quarantines_bad_lines_and_rerun_replaces_output(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    lines = b"1,1,START,,,-74,40.75,-74,40.75\n2,1,END,,,2,48,2,48\nbroken\n"
    (input_dir / "day.csv.gz").write_bytes(gzip.compress(lines))
    assert collect_sorted(
        rides.cleanse_ride_files(spark, str(input_dir), str(output_dir)), "ride_id"
    ) == [(1,)]

    (output_dir / "run-notes.txt").write_text("kept")
    cli.main(
        [
            "cleanse-ride-files",
            "--files",
            str(input_dir),
            "--output",
            str(output_dir),
            "--city",
            "1,47,3,49",
        ]
    )
    written_df = read_results(spark, str(output_dir), "rides")
    assert collect_sorted(
        written_df, "outcome", "ride_id", "file_name", "line", "verdict"
    ) == [
        ("accepted", 2, "day.csv.gz", None, "ok"),
        ("quarantined", None, "day.csv.gz", "broken", "field_count"),
    ]
    assert (output_dir / "run-notes.txt").exists()


def test_rejected_query_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines_path = write_rows(
        tmp_path / "lines.parquet",
        [(1, at(0), "1, 2"), (2, at(0), "here")],
        QUERY_LINES,
    )
    rides.ingest_point_queries(spark, lines_path, str(tmp_path))
    assert collect_sorted(
        filter_quarantined(read_results(spark, str(tmp_path), "queries")),
        "query_id",
        "line",
    ) == [(2, "here")]


def test_archive_moves_updated_event_without_rewriting_other_partitions(
    spark, tmp_path, monkeypatch
):
    events = [
        make_pickup(1, 0),
        make_pickup(2, -MINUTES_PER_DAY, arrived=1),
        make_pickup(2, MINUTES_PER_DAY),
        make_pickup(3, None, arrived=MINUTES_PER_DAY),
    ]
    events_path = write_rows(tmp_path / "events.parquet", events)
    output_dir = str(tmp_path)
    first_load = collect_sorted(
        incremental.archive_rides(spark, events_path, output_dir, FIRST)
    )
    locations_before = incremental.open_archive(spark, output_dir).locations

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "write_text", _simulate_crash)
        incremental.archive_rides(spark, events_path, output_dir, SECOND)
    assert (
        collect_sorted(incremental.open_archive(spark, output_dir).read()) == first_load
    )

    archive_df = incremental.archive_rides(spark, events_path, output_dir, SECOND)
    locations_after = incremental.open_archive(spark, output_dir).locations
    assert collect_sorted(archive_df, "ride_id", "event_day") == [
        (1, FIRST),
        (2, SECOND),
        (3, None),
    ]
    assert sorted(locations_after) == ["2024-01-01", "2024-01-02", "none"]
    assert locations_after["2024-01-01"] == locations_before["2024-01-01"]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.archive_rides, statements.RIDE_ARCHIVE_SQL),
        (incremental.upsert_rides, statements.RIDE_TABLE_UPSERT_SQL),
    ],
    ids=["archive", "upsert"],
)
def test_daily_loads_are_idempotent_and_order_independent(
    spark, awkward_dir, tmp_path, job, statement
):
    for day in (SECOND, FIRST, date(2023, 12, 31), FIRST):
        result_df = job(
            spark, feed_path(awkward_dir, "ride_events"), str(tmp_path), day
        )
    assert_same_rows(result_df, run_duckdb_query(awkward_dir, statement))


def test_models_refresh_incrementally_from_new_day(spark, tmp_path):
    def load_trip(file_name: str, trip: dict):
        return incremental.refresh_travel_models(
            spark, write_rows(tmp_path / file_name, [trip]), str(tmp_path)
        )

    load_trip("first.parquet", make_dropoff(1, 0, 5, origin=point_km_north(1)))
    for _ in range(2):
        versions_df = load_trip(
            "third.parquet",
            make_dropoff(
                2,
                2 * MINUTES_PER_DAY,
                2 * MINUTES_PER_DAY + 8,
                origin=point_km_north(2),
            ),
        )
    expected = [(FIRST, 1, None), (THIRD, 2, pytest.approx(3, rel=1e-3))]
    assert collect_sorted(versions_df, "load_day", "trips", "slope") == expected
    with pytest.raises(ValueError, match="cannot load 2024-01-02"):
        load_trip(
            "second.parquet", make_dropoff(3, MINUTES_PER_DAY, MINUTES_PER_DAY + 1)
        )


def test_refresh_rebuilds_latest_day_on_new_events_and_rejects_other_changes(
    spark, source, output, tmp_path
):
    def append_and_refresh(source_dir: Path, *start_minutes: int) -> list[tuple]:
        events_path = append_stream_file(
            source_dir,
            [
                make_dropoff(n, n, n + 5, origin=point_km_north(1))
                for n in start_minutes
            ],
        )
        return collect_sorted(
            incremental.refresh_travel_models(spark, events_path, output.path),
            "load_day",
            "trips",
        )

    assert append_and_refresh(source, 1, 2, 3) == [(FIRST, 3)]
    assert append_and_refresh(source, 4, 5, 6) == [(FIRST, 6)]
    assert append_and_refresh(source, 7, MINUTES_PER_DAY) == [(FIRST, 7), (SECOND, 8)]
    assert (
        append_and_refresh(source, MINUTES_PER_DAY + 1)
        == append_and_refresh(source)
        == [(FIRST, 7), (SECOND, 9)]
    )
    with pytest.raises(ValueError, match="lacks events of that day"):
        append_and_refresh(
            tmp_path / "elsewhere",
            MINUTES_PER_DAY + 2,
            MINUTES_PER_DAY + 3,
            MINUTES_PER_DAY + 4,
        )
    with pytest.raises(ValueError, match="cannot load 2024-01-01"):
        append_and_refresh(source, 8)


def test_event_files_are_counted_once_regardless_of_path_format(spark, source, output):
    def restate(events_path: str) -> list[tuple]:
        windows = SlidingWindows(5 * MINUTE, 5 * MINUTE)
        return collect_sorted(
            incremental.restate_popular_places(
                spark, events_path, output.path, windows=windows
            ),
            "cnt",
        )

    assert restate(
        append_stream_file(
            source, [make_pickup(1, 0)] * 20 + [make_pickup(2, 0, arrived=9)]
        )
    ) == [(21,)]
    assert restate(append_stream_file(source, [make_pickup(3, 0, arrived=10)] * 5)) == [
        (26,)
    ]
    assert restate(f"{source}/") == restate(f"file://{source}/1.parquet") == [(26,)]
    write_rows(source / "1.parquet", [make_pickup(n, 0, arrived=10) for n in range(50)])
    with pytest.raises(ValueError, match="has changed since it was loaded"):
        restate(str(source))


def test_late_events_reindex_only_changed_places_even_after_crash(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path)
    windows = SlidingWindows(5 * MINUTE, 5 * MINUTE)
    on_time_path = write_rows(
        tmp_path / "on_time.parquet",
        [make_pickup(1, 0)] * 19 + [make_pickup(2, 5)] * 20,
    )
    late_path = write_rows(tmp_path / "late.parquet", [make_pickup(3, 0, arrived=6)])
    assert incremental.restate_popular_places(
        spark, on_time_path, output_dir, windows=windows
    ).isEmpty()

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BulkFiles, "write", _simulate_crash)
        incremental.restate_popular_places(
            spark, late_path, output_dir, windows=windows
        )
    for _ in range(2):
        restated_df = incremental.restate_popular_places(
            spark, late_path, output_dir, windows=windows
        )
    assert collect_sorted(restated_df, "on_time_cnt", "cnt", "newly_popular") == [
        (19, 20, True)
    ]
    requests = "".join(path.read_text() for path in tmp_path.glob("documents/*/part-*"))
    assert (
        requests.count('"cnt":')
        == BulkFiles(f"{output_dir}/documents").current_documents(spark).count()
        == 2
    )


def test_stored_table_removes_only_its_own_stale_files(spark, tmp_path):
    for versions in (range(1, 5), range(5, 9)):
        table = StoredTable(spark, str(tmp_path), make_schema(id=LONG))
        existing_paths = set(tmp_path.iterdir())
        for version in versions:
            table.replace(table.read().union(spark.range(version, version + 1)))
        assert existing_paths <= set(tmp_path.iterdir())
        assert len(set(tmp_path.glob("files-*")) - existing_paths) == 2
    assert table.read().count() == 8
    assert len(table.superseded()) == 3


def test_change_log_compacts_without_data_loss(spark, tmp_path):
    for n in range(17):
        log = ChangeLog(
            spark, str(tmp_path), make_schema(id=LONG), "id", lambda df: df.distinct()
        )
        log.append(spark.range(n, n + 2))
    assert collect_sorted(log.read()) == [(n,) for n in range(18)]
    assert sorted(map(int, log.table.locations)) == [8, 16, 17]
    assert (
        collect_sorted(log.read_for(spark.range(17, 30)))
        == collect_sorted(log.read_for(spark.range(17, 900)))
        == [(17,)]
    )


def test_change_log_point_lookup_avoids_full_scan(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path), make_schema(id=LONG), "id")
    log.append(
        spark.range(1_000_000, numPartitions=1).selectExpr("id * 7919 % 1000000 AS id")
    )
    result_df = log.read_for(spark.range(500_000, 500_001))
    assert result_df.collect() == [(500_000,)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 50_000


def test_iteration_checkpoint_keeps_only_latest_version(spark):
    checkpoint = IterationCheckpoint(spark)
    df = checkpoint.replace(checkpoint.replace(spark.range(3)).filter("id > 0"))
    checkpoint_dir = Path(urlparse(df.inputFiles()[0]).path).parents[1]
    assert df.count() == 2 and len(list(checkpoint_dir.iterdir())) == 1


def test_stored_table_ignores_truncated_manifest_and_rejects_concurrent_writer(
    spark, tmp_path
):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), make_schema(id=LONG))

    open_table().replace(spark.range(3), load="first")
    (tmp_path / "manifest-0000000002").write_text('{"parts": {"al')
    table = open_table()
    concurrent_writer = open_table()
    assert (table.notes, table.read().count()) == ({"load": "first"}, 3)
    table.annotate(load="second")
    with pytest.raises(Py4JJavaError, match="already exists"):
        concurrent_writer.annotate(load="other")
    assert open_table().notes == {"load": "second"}


def test_failed_rerun_preserves_previous_output(spark, tmp_path):
    output_dir = str(tmp_path)
    replace_results(spark.range(1), output_dir, "numbers")
    with pytest.raises(OSError), new_run(spark, output_dir) as run:
        _simulate_crash(write_results(spark.range(2), run, "numbers"))
    assert read_results(spark, output_dir, "numbers").count() == 1
    replace_results(spark.range(3), output_dir, "numbers")
    assert read_results(spark, output_dir, "numbers").count() == 3


def test_empty_partitioned_result_preserves_columns(spark, tmp_path):
    replace_results(
        spark.range(0).selectExpr("id", "id AS part"), str(tmp_path), "numbers", "part"
    )
    assert read_results(spark, str(tmp_path), "numbers").columns == ["id", "part"]


def test_plain_text_queries_get_stable_ids_and_file_modification_time(spark, tmp_path):
    text_path = tmp_path / "typed.txt"
    text_path.write_text("1, 2\r\n1, 2\n")
    os.utime(text_path, (0, at(5).timestamp()))
    first_run, second_run = (
        collect_sorted(
            rides.ingest_point_queries(spark, str(text_path), str(tmp_path), True)
        )
        for _ in range(2)
    )
    assert [row[1:] for row in first_run] == [(at(5), True, 1, 2)] * 2
    assert first_run == second_run and first_run[0] != first_run[1]


def test_scratch_dirs_and_checkpoints_use_session_config(spark, tmp_path):
    configured_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(new_scratch_dir(spark)).parent == Path(configured_dir)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    materialize(spark.range(1))
    assert configured_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_dir(cluster_session)


def test_cli_parses_typed_arguments():
    command = "stream-popular-places --events in --output out --city=-1,0,1,2 --windows 600,60 --delay 120"
    job, options = cli.parse_command(
        [*command.split(), "--until", "caught-up", "--max-files", "3", "--typed-index"]
    )
    assert job is cli.JOBS["stream-popular-places"]
    assert options == {
        "events": "in",
        "output": "out",
        "city": CityGrid(-1, 0, 1, 2),
        "windows": SlidingWindows(10 * MINUTE, MINUTE),
        "delay": 2 * MINUTE,
        "threshold": 20,
        "indexing": IndexingConfig(typed_index=True),
        "schedule": Schedule(StopCondition.CAUGHT_UP, max_files=3),
    }


def test_cli_writes_report_by_name(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "report",
            "--name",
            "tumbling_sum",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_same_rows(
        read_results(spark, str(tmp_path), "tumbling_sum"),
        run_duckdb_query(awkward_dir, feeds.TUMBLING_SUM_SQL),
    )


def _capture_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_demand_counts_push_down_city_filter_and_prune_columns(
    spark, sample_dir, capsys
):
    plan = _capture_plan(places.sliding_count(spark, sample_dir), capsys)
    assert "GreaterThanOrEqual(start_lon,-74.25)" in plan
    assert not any(term in plan for term in ("taxi_id", "arrived_at", "Python"))


def test_ride_files_are_parsed_in_one_scan_without_shuffle(spark, tmp_path, capsys):
    (tmp_path / "day.csv.gz").write_bytes(gzip.compress(b""))
    plan = _capture_plan(read_rides(spark, str(tmp_path)), capsys)
    assert plan.count(") Scan text") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [nearest.query_distances, nearest.k_nearest_taxis, feeds.controlled_word_count],
)
def test_queries_use_equi_joins(spark, awkward_dir, capsys, query):
    plan = _capture_plan(query(spark, awkward_dir), capsys)
    assert not any(
        term in plan for term in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
