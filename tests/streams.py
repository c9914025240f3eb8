"""Shared helpers for streaming job tests."""

from datetime import timedelta
from pathlib import Path

from hailgrid.schemas import TOKEN_ITEMS
from hailgrid.sources.search_index import BulkFiles
from hailgrid.streaming.runtime import Schedule, StopCondition
from tests.support import at, epoch_ms, append_stream_file, collect_sorted

CATCH_UP = Schedule(StopCondition.CAUGHT_UP, idle=timedelta(days=1))
FINISH = Schedule(StopCondition.END_OF_INPUT)


class JobOutput:
    """Access to the tables, documents and checkpoint in a job's output directory."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.path = str(folder)

    def rows(self, table: str, *columns: str) -> list[tuple]:
        return collect_sorted(self.spark.read.parquet(f"{self.path}/{table}"), *columns)

    def documents(self) -> list[tuple]:
        return collect_sorted(
            BulkFiles(f"{self.path}/documents").current_documents(self.spark),
            "doc_time",
            "doc_cnt",
        )

    def lose_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash between processing and committing a micro-batch."""
        commits_dir = self.folder / "state/checkpoints/main/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def append_token_files(
    folder: Path, control_items: list[tuple], data_items: list[tuple]
) -> list[str]:
    """Append one file each to the control and data streams and return their directories.

    Items are ``(n, token)`` tuples, where n is both the position and the arrival time in seconds.
    """
    return [
        append_stream_file(
            folder / name,
            [(n, at(seconds=n), token) for n, token in items],
            TOKEN_ITEMS,
        )
        for name, items in [("control", control_items), ("data", data_items)]
    ]


def make_pickup_message(
    partition: int, minute: float, published: float | None = None
) -> tuple:
    coordinate_fields = (
        '"start_lon":-74,"start_lat":40.75,"end_lon":-74,"end_lat":40.75'
    )
    payload = f'{{"ride_id":1,"taxi_id":1,"is_start":true,"start_time":{epoch_ms(minute)},{coordinate_fields}}}'
    return (
        partition,
        0,
        at(minute if published is None else published),
        None,
        payload.encode(),
    )
