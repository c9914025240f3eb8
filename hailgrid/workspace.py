"""Manage intermediate results and small files on shared cluster storage."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hailgrid-")
    checkpoint_dir = checkpoint_dir.rstrip("/")
    if not active_dir or urlparse(checkpoint_dir).path not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. This truncates the lineage, and the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read it back. Use instead of ``materialize`` for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a few iterations the planner
    spends minutes on numbers with millions of digits. A written table reports its actual size.
    """
    return IterationCheckpoint(rows.sparkSession).replace(rows)


class IterationCheckpoint:
    """Like ``materialize_as_table``, for loops in which each iteration needs only the previous result."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_dir(spark)
        self._passes = 0

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` and delete the previous iteration's table, invalidating any DataFrame that reads it."""
        self._passes += 1
        path = f"{self._path}/pass-{self._passes}"
        rows.write.parquet(path)
        if self._passes > 1:
            Folder(self._spark, self._path).remove(f"pass-{self._passes - 1}")
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Embed a few rows, such as model parameters, in the plan as a local relation. Reading it runs no Python task."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def relabel_as_utc(table: pa.Table) -> pa.Table:
    """Relabel timestamps as UTC. Spark passes them to tasks in the session time zone but only accepts UTC results."""
    utc_type = pa.timestamp("us", "UTC")
    return table.cast(
        pa.schema(
            f.with_type(utc_type) if pa.types.is_timestamp(f.type) else f
            for f in table.schema
        )
    )


class Folder:
    """A directory on any Hadoop-compatible file system, for listings and files of a few kilobytes."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._entry(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self._root}")

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Callers must only pass names they created during this run."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)
