import os
from pathlib import Path

import pytest

from hailgrid.operators.skew import BROADCAST_LIMIT_SETTING
from hailgrid.schemas import FEEDS
from hailgrid.session import build_session
from tests.awkward import generate_edge_case_feeds
from tests.streams import JobOutput
from tests.support import write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A quarter-hour UTC offset exposes any result that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # On a local disk the default manager spawns a shell process for every file it renames.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _write_feeds(output_dir: Path, feeds: dict[str, list[dict]]) -> str:
    for name, schema in FEEDS.items():
        write_rows(output_dir / f"{name}.parquet", feeds.get(name, []), schema)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return _write_feeds(tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write_feeds(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits_broadcast(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)


@pytest.fixture
def output(spark, tmp_path) -> JobOutput:
    return JobOutput(spark, tmp_path / "output")


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "source").mkdir()
    return tmp_path / "source"
