"""Tests for search documents, bulk files and live indexing against a mocked server."""

import io
import json
import urllib.error
import urllib.request
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from hailgrid.functions.geo import CityGrid
from hailgrid.operators.places import popular_places
from hailgrid.schemas import BOOLEAN, FLOAT, LONG, make_schema
from hailgrid.sources.search_index import (
    BulkEndpoint,
    BulkFiles,
    IndexingConfig,
    LiveIndexWriter,
    index_documents,
    places_from_documents,
)
from tests.support import make_df, collect_sorted

PLACE_COUNTS_SCHEMA = make_schema(
    lon=FLOAT, lat=FLOAT, window_end_ms=LONG, is_start=BOOLEAN, cnt=LONG
)


def _build_documents(spark, counts: dict[int, int]):
    return index_documents(
        make_df(
            spark,
            [
                (-73.99, 40.75, window_end_ms, True, cnt)
                for window_end_ms, cnt in counts.items()
            ],
            PLACE_COUNTS_SCHEMA,
        )
    )


def test_each_document_follows_its_action_line(spark, tmp_path):
    BulkFiles(str(tmp_path), typed=True).write(
        _build_documents(spark, {1704067800000: 20})
    )
    action, body = "".join(
        path.read_text() for path in tmp_path.glob("batch=0/part-*")
    ).splitlines()
    metadata = {
        "_index": "nyc-places",
        "_type": "popular-locations",
        "_id": "1704067800000_40.75,-73.99_true",
    }
    assert json.loads(action) == {"index": metadata}
    assert (
        body
        == '{"time":"1704067800000","location":"40.75,-73.99","isStart":"true","cnt":"20"}'
    )


def test_locations_use_shortest_round_trip_decimals_across_grid(spark):
    grid = CityGrid().cells
    cell = col("id") % grid.height * grid.width + col("id")
    counts_df = spark.range(grid.width).select(cell, "id", lit(True), lit(20))
    places_df = popular_places(
        counts_df.toDF("cell", "window_end_ms", "is_start", "cnt")
    )
    expected = sorted(
        (f"{np.float32(lat)!s},{np.float32(lon)!s}",)
        for lon, lat in collect_sorted(places_df, "lon", "lat")
    )
    assert collect_sorted(index_documents(places_df), "doc_location") == expected
    assert collect_sorted(
        places_from_documents(index_documents(places_df))
    ) == collect_sorted(places_df)


def test_replays_and_corrections_overwrite_documents(spark, tmp_path):
    index = BulkFiles(str(tmp_path))
    for batch_id, counts in [(2, {1: 20, 2: 21}), (10, {2: 25}), (2, {1: 20, 2: 21})]:
        index.write(_build_documents(spark, counts), batch_id)
    assert collect_sorted(index.current_documents(spark), "doc_time", "doc_cnt") == [
        ("1", "20"),
        ("2", "25"),
    ]


def test_live_writer_retries_throttled_documents_and_quarantines_rejections(
    spark, tmp_path
):
    received_path = tmp_path / "received"
    attempts = {}

    def fake_send(requests: list[str]) -> list[int]:
        statuses = []
        for request in requests:
            doc_time = json.loads(request.splitlines()[1])["time"]
            attempts[doc_time] = attempts.get(doc_time, 0) + 1
            statuses.append(
                400
                if doc_time == "0"
                else 429 if attempts[doc_time] <= int(doc_time) % 3 else 201
            )
            with received_path.open("a") as log:
                log.write(f"{doc_time}\n" if statuses[-1] == 201 else "")
        return statuses

    writer = LiveIndexWriter(
        fake_send, str(tmp_path), documents_per_request=4, first_pause=timedelta(0)
    )
    writer.write(_build_documents(spark, dict.fromkeys(range(30), 20)).coalesce(2))
    assert sorted(map(int, received_path.read_text().split())) == list(range(1, 30))
    [(request, status)] = collect_sorted(
        spark.read.parquet(str(tmp_path / "rejected_documents")), "request", "status"
    )
    assert '"time":"0"' in request and status == 400


def test_live_writer_raises_when_retries_are_exhausted(spark, tmp_path):
    writer = LiveIndexWriter(
        lambda requests: [503] * len(requests),
        str(tmp_path),
        attempts=2,
        first_pause=timedelta(0),
    )
    with pytest.raises(PythonException, match="still refuses 1 documents"):
        writer.write(_build_documents(spark, {1: 20}))


def test_bulk_endpoint_sends_ndjson_and_distinguishes_transient_from_permanent_errors(
    monkeypatch,
):
    url, http_requests = "http://search.invalid/", []
    responses = [
        io.BytesIO(b'{"items":[{"index":{"status":201}},{"index":{"status":429}}]}'),
        ConnectionResetError(),
        urllib.error.HTTPError(url, 429, "busy", {}, None),
        urllib.error.HTTPError(url, 401, "who are you", {}, None),
    ]

    def fake_urlopen(request, timeout):
        http_requests.append(request)
        if isinstance(response := responses.pop(0), Exception):
            raise response
        return response

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    send = BulkEndpoint(url)
    requests = ["a\nb", "c\nd"]
    assert [send(requests) for _ in range(3)] == [[201, 429], [503, 503], [429, 429]]
    assert (http_requests[0].full_url, http_requests[0].data) == (
        "http://search.invalid/_bulk",
        b"a\nb\nc\nd\n",
    )
    with pytest.raises(urllib.error.HTTPError):
        send(requests)


def test_rerun_leaves_no_stale_documents_in_aliased_index(spark, tmp_path):
    aliases = {}

    def fake_send(requests: list[str]) -> list[int]:
        for action, body in (
            map(json.loads, request.splitlines()) for request in requests
        ):
            (tmp_path / f"{action['index']['_index']}.{body['time']}").touch()
        return [201] * len(requests)

    for run, counts in enumerate([{1: 20, 2: 20}, {2: 21}, {}]):
        writer = LiveIndexWriter(
            fake_send, str(tmp_path / f"run-{run}"), move_alias=aliases.__setitem__
        )
        writer.replace(_build_documents(spark, counts))
        assert {
            int(path.suffix[1:]) for path in tmp_path.glob(f"{aliases['nyc-places']}.*")
        } == counts.keys()


def test_alias_swap_is_atomic_and_fails_over_to_available_host(monkeypatch):
    received_requests = []

    def fake_urlopen(request, timeout):
        if request.host == "down.invalid":
            raise ConnectionRefusedError
        received_requests.append((request.method, request.selector, request.data))
        if request.selector.endswith("_refresh"):
            raise urllib.error.HTTPError(
                request.full_url, 404, "no such index", {}, None
            )
        return io.BytesIO(b"{}")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    writer = IndexingConfig(
        "http://down.invalid, http://up.invalid", documents_per_request=7
    ).open("unused")
    writer.move_alias("places", "places-2")
    actions = [
        {"remove": {"index": "places-*", "alias": "places"}},
        {"add": {"index": "places-2", "alias": "places"}},
    ]
    assert received_requests[1:] == [
        ("PUT", "/places-2", b""),
        ("POST", "/_aliases", json.dumps({"actions": actions}).encode()),
    ]
    assert writer.documents_per_request == 7
