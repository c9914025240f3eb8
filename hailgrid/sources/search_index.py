"""Search index sinks for popular places, using the Elasticsearch and OpenSearch bulk format.

A document's id depends only on its location, window and event type. Resending it, with or without a corrected
count, overwrites the existing document, so all writes are idempotent.
"""

import json
import random
import time
import urllib.error
import urllib.request
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import timedelta
from http.client import HTTPException
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    from_json,
    get,
    get_json_object,
    lit,
    max_by,
    regexp_extract,
    split,
    struct,
    to_json,
)

from hailgrid.schemas import LONG, STRING, make_schema
from hailgrid.sources.tables import write_batch
from hailgrid.workspace import Folder, create_local_table

# Target index and mapping type, and the source column for each of the four string fields in a document.
INDEX_NAME = "nyc-places"
MAPPING_TYPE = "popular-locations"
DOCUMENT_FIELDS = {
    "time": "doc_time",
    "location": "doc_location",
    "isStart": "doc_is_start",
    "cnt": "doc_cnt",
}


def index_documents(places: DataFrame) -> DataFrame:
    """Build ``doc_id`` and the four document fields for each popular place. The location format is "lat,lon"."""
    fields = places.select(
        col("window_end_ms").cast("string").alias("doc_time"),
        concat_ws(",", col("lat").cast("string"), col("lon").cast("string")).alias(
            "doc_location"
        ),
        col("is_start").cast("string").alias("doc_is_start"),
        col("cnt").cast("string").alias("doc_cnt"),
    )
    return fields.select(
        concat_ws("_", "doc_time", "doc_location", "doc_is_start").alias("doc_id"), "*"
    )


def places_from_documents(documents: DataFrame) -> DataFrame:
    """Convert documents back to popular places; the inverse of ``index_documents``."""
    location = split("doc_location", ",").cast("array<float>")
    return documents.select(
        location[1].alias("lon"),
        location[0].alias("lat"),
        col("doc_time").cast("long").alias("window_end_ms"),
        col("doc_is_start").cast("boolean").alias("is_start"),
        col("doc_cnt").cast("long").alias("cnt"),
    )


@dataclass(frozen=True, kw_only=True)
class SearchIndex(ABC):
    """Base class for index sinks. ``typed`` adds the mapping type to every request, as older servers require."""

    name: str = INDEX_NAME
    typed: bool = False

    @abstractmethod
    def write(self, documents: DataFrame, batch_id: int = 0) -> None:
        """Index ``documents``. Batch ids increase over time; a repeated id indicates a replay."""

    def replace(self, documents: DataFrame) -> None:
        """Replace the index contents with ``documents``. For a new output directory this is a plain write."""
        self.write(documents)

    def requests(self, documents: DataFrame) -> DataFrame:
        """Build one ``request`` per document, with the action and source lines in one value to keep them together."""
        metadata = {
            "_index": lit(self.name),
            "_type": lit(MAPPING_TYPE),
            "_id": col("doc_id"),
        }
        action = struct(
            *(
                value.alias(key)
                for key, value in metadata.items()
                if self.typed or key != "_type"
            )
        )
        body = struct(
            *(col(column).alias(field) for field, column in DOCUMENT_FIELDS.items())
        )
        lines = concat_ws("\n", to_json(struct(action.alias("index"))), to_json(body))
        return documents.select(lines.alias("request"))


@dataclass(frozen=True)
class BulkFiles(SearchIndex):
    """Sink that writes bulk request files to ``batch=<id>/part-*``, to be posted in batch order."""

    path: str

    def write(self, documents: DataFrame, batch_id: int = 0) -> None:
        write_batch(self.requests(documents), self.path, batch_id, format="text")

    def current_documents(self, spark: SparkSession) -> DataFrame:
        """Return the latest document for each id, matching the index contents after all files are posted."""
        if Folder(spark, self.path).names("batch="):
            batch = (
                regexp_extract("_metadata.file_path", r"/batch=(\d+)/[^/]+$", 1)
                .cast("long")
                .alias("batch")
            )
            requests = spark.read.text(self.path, lineSep='{"index":').select(
                col("value").alias("request"), batch
            )
        else:
            requests = create_local_table(
                spark, [], make_schema(request=STRING, batch=LONG)
            )
        lines = split("request", "\n")
        body = from_json(
            get(lines, 1), make_schema(**dict.fromkeys(DOCUMENT_FIELDS, STRING))
        )
        return (
            requests.filter(col("request") != "")
            .groupBy(get_json_object(lines[0], "$._id").alias("doc_id"))
            .agg(max_by(body, "batch").alias("body"))
            .select(
                "doc_id",
                *(
                    col("body")[field].alias(column)
                    for field, column in DOCUMENT_FIELDS.items()
                ),
            )
        )


class BulkEndpoint:
    """HTTP client for a search cluster's comma-separated ``urls``, with sticky host selection and failover."""

    def __init__(self, urls: str, timeout: timedelta = timedelta(seconds=60)):
        self.hosts = [url.strip().rstrip("/") for url in urls.split(",")]
        self.timeout = timeout
        self._turn: int | None = None

    def __call__(self, requests: list[str]) -> list[int]:
        """Post a bulk request and return the HTTP status of each document."""
        try:
            response = self._ask(
                "POST",
                "_bulk",
                "".join(f"{request}\n" for request in requests),
                "x-ndjson",
            )
            return [item["index"]["status"] for item in json.loads(response)["items"]]
        except urllib.error.HTTPError as error:
            if not _is_retryable(error.code):
                raise
            return [error.code] * len(requests)
        except (OSError, HTTPException):
            return [503] * len(requests)

    def move_alias(self, alias: str, index: str) -> None:
        """Atomically point ``alias`` at ``index`` only, creating the index if no documents were written to it."""
        try:
            self._ask("POST", f"{index}/_refresh")
        except urllib.error.HTTPError as error:
            if error.code != 404:
                raise
            self._ask("PUT", index)
        actions = [
            {"remove": {"index": f"{alias}-*", "alias": alias}},
            {"add": {"index": index, "alias": alias}},
        ]
        self._ask("POST", "_aliases", json.dumps({"actions": actions}))

    def _ask(
        self, method: str, path: str, body: str = "", media_subtype: str = "json"
    ) -> bytes:
        # Pick a random host on first use to balance tasks across the hosts.
        start_index = (
            random.randrange(len(self.hosts)) if self._turn is None else self._turn
        )
        for attempt in range(len(self.hosts)):
            self._turn = (start_index + attempt) % len(self.hosts)
            url = f"{self.hosts[self._turn]}/{path}"
            headers = {"Content-Type": f"application/{media_subtype}"}
            request = urllib.request.Request(url, body.encode(), headers, method=method)
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout.total_seconds()
                ) as response:
                    return response.read()
            except (OSError, HTTPException) as error:
                if attempt == len(self.hosts) - 1 or not _is_retryable(
                    getattr(error, "code", 503)
                ):
                    raise


def _is_retryable(status: int) -> bool:
    return status in (408, 429) or status >= 500


@dataclass(frozen=True)
class LiveIndexWriter(SearchIndex):
    """Sink that writes to a live search server by calling ``send`` on the executors.

    Transient failures are retried with exponential backoff. Once ``attempts`` is exhausted the task fails, so the
    batch is replayed rather than lost. Permanently rejected documents are written to the dead-letter table
    ``<output>/rejected_documents``.
    """

    send: Callable[[list[str]], list[int]]
    output: str
    documents_per_request: int = 500
    attempts: int = 8
    first_pause: timedelta = timedelta(milliseconds=250)
    move_alias: Callable[[str, str], None] | None = None

    def replace(self, documents: DataFrame) -> None:
        """Populate a new index, then point the alias ``name`` at it. Old indexes are left to a retention policy."""
        if self.move_alias is None:
            raise ValueError("replacing all documents needs move_alias")
        new_index = replace(self, name=f"{self.name}-{uuid.uuid4().hex}")
        new_index.write(documents)
        self.move_alias(self.name, new_index.name)

    def write(self, documents: DataFrame, batch_id: int = 0) -> None:
        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (
                request for batch in batches for request in batch["request"].to_pylist()
            )
            for chunk in batched(requests, self.documents_per_request):
                if rejected := self._deliver(list(chunk)):
                    yield pa.RecordBatch.from_pylist(rejected)

        rejected_df = self.requests(documents).mapInArrow(
            send_partition, make_schema(request=STRING, status=LONG)
        )
        write_batch(rejected_df, f"{self.output}/rejected_documents", batch_id)

    def _deliver(self, pending: list[str]) -> list[dict]:
        rejected = []
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause.total_seconds() * 2 ** (attempt - 1))
            failed = [
                result
                for result in zip(pending, self.send(pending), strict=True)
                if result[1] >= 300
            ]
            rejected += [
                {"request": request, "status": status}
                for request, status in failed
                if not _is_retryable(status)
            ]
            pending = [request for request, status in failed if _is_retryable(status)]
            if not pending:
                return rejected
        raise ConnectionError(
            f"the search index still refuses {len(pending)} documents after {self.attempts} attempts"
        )


@dataclass(frozen=True)
class IndexingConfig:
    """Index sink settings. Documents go to the comma-separated hosts in ``index_url``, or to bulk files if unset."""

    index_url: str | None = None
    index_name: str = INDEX_NAME
    typed_index: bool = False
    documents_per_request: int = LiveIndexWriter.documents_per_request

    def open(self, output: str) -> SearchIndex:
        index_options = {"name": self.index_name, "typed": self.typed_index}
        if not self.index_url:
            return BulkFiles(f"{output}/documents", **index_options)
        client = BulkEndpoint(self.index_url)
        return LiveIndexWriter(
            client,
            output,
            self.documents_per_request,
            move_alias=client.move_alias,
            **index_options,
        )
