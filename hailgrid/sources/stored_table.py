"""Partitioned Parquet tables with atomic incremental updates."""

import json
import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit
from pyspark.sql.types import StructType

from hailgrid.schemas import LONG, make_schema
from hailgrid.workspace import Folder, cached, create_local_table

Resolver = Callable[[DataFrame], DataFrame]


def _merge_ranges(*ranges: list[int]) -> list[int]:
    return [min(lower for lower, _ in ranges), max(upper for _, upper in ranges)]


class StoredTable:
    """A single-writer table with atomic multi-partition overwrites that needs no table format on the cluster.

    Spark cannot safely overwrite files that it is reading. New partitions are therefore written to a new directory,
    ``files-<id>/part=<value>``, and committed by a small manifest that maps each partition to its current directory.
    A job that fails before the commit leaves the table unchanged. ``notes`` is metadata saved with the manifest, so
    a job can record which load or micro-batch the table already contains.

    ``part`` is the partition expression, a date or an integer; without it the table has a single partition. Each
    file is sorted by ``order``, so that filters on those columns skip most Parquet pages.

    An instance deletes its own files once they are two versions out of date. It never deletes files from earlier
    runs; ``superseded`` lists the directories that a retention policy may delete.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = order
        self.notes: dict = {}
        self._part = (
            lit("all") if part is None else coalesce(part.cast("string"), lit("none"))
        ).alias("part")
        self._folder = Folder(spark, path)
        self._homes: dict[str, str] = {}
        self._own: set[str] = set()

        manifests = self._folder.names("manifest-")
        self._manifest = manifests[-1] if manifests else "manifest-0"
        for name in reversed(manifests):
            # Skip manifests truncated by a crash, which have no trailing newline.
            if (text := self._folder.read_text(name)).endswith("\n"):
                manifest = json.loads(text)
                self._homes = manifest["parts"]
                self.notes = manifest["notes"]
                break

    @property
    def locations(self) -> dict[str, str]:
        """The directory of each non-empty partition."""
        return {
            part: f"{self.path}/{data_dir}/part={part}"
            for part, data_dir in self._homes.items()
        }

    def superseded(self) -> list[str]:
        """List the partition directories that the current version no longer references."""
        data_dirs = (f"{self.path}/{name}" for name in self._folder.names("files-"))
        all_paths = {
            f"{path}/{part}"
            for path in data_dirs
            for part in Folder(self.spark, path).names("part=")
        }
        return sorted(all_paths - set(self.locations.values()))

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        paths = [
            path
            for part, path in self.locations.items()
            if parts is None or part in parts
        ]
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(
        self, rows: DataFrame, parts: Collection[str] | None = None, **notes
    ) -> None:
        """Overwrite the partitions in ``parts``, or the whole table, with ``rows`` and update ``notes``."""
        data_dir = f"files-{uuid.uuid4().hex}"
        sorted_df = rows.select(*self.schema.names, self._part).sortWithinPartitions(
            "part", *self._order
        )
        sorted_df.write.partitionBy("part").parquet(f"{self.path}/{data_dir}")
        self._own.add(data_dir)
        written = (
            name.removeprefix("part=")
            for name in Folder(self.spark, f"{self.path}/{data_dir}").names("part=")
        )
        unchanged = {
            part: old_dir
            for part, old_dir in self._homes.items()
            if parts is not None and part not in parts
        }
        self._commit(unchanged | dict.fromkeys(written, data_dir), notes)

    def annotate(self, **notes) -> None:
        self._commit(self._homes, notes)

    def merge(
        self,
        updates: DataFrame,
        resolve: Resolver,
        moving_key: str | None = None,
        **notes,
    ) -> None:
        """Rewrite the affected partitions by applying ``resolve`` to the union of their rows and ``updates``.

        If an update can move a row between partitions, ``moving_key`` names the id column shared by both versions.
        """
        key = col(moving_key) if moving_key else lit(0)
        with cached(updates.select(*self.schema.names)) as updates:
            ranges = dict(
                updates.groupBy(self._part).agg(array(F.min(key), F.max(key))).collect()
            )
            affected = set(ranges)
            if moving_key and affected:
                stored_ranges = self.notes.get("id_ranges", {})
                affected |= self._holders(
                    updates.select(key),
                    _merge_ranges(*ranges.values()),
                    stored_ranges.keys() - affected,
                )
                notes["id_ranges"] = stored_ranges | {
                    part: _merge_ranges(bounds, stored_ranges.get(part, bounds))
                    for part, bounds in ranges.items()
                }
            self.replace(
                resolve(updates.unionByName(self.read(affected))), affected, **notes
            )

    def _holders(
        self, ids: DataFrame, id_range: list[int], parts: set[str]
    ) -> set[str]:
        """Return the ``parts`` containing any of ``ids``, pruning by id range and scanning only the id column."""
        (key,), (min_id, max_id), ranges = (
            ids.columns,
            id_range,
            self.notes.get("id_ranges"),
        )
        candidates = {
            part
            for part in parts
            if ranges[part][0] <= max_id and min_id <= ranges[part][1]
        }
        if not candidates:
            return set()
        matched_df = (
            self.read(candidates)
            .filter(col(key).between(min_id, max_id))
            .join(ids.distinct(), key, "semi")
        )
        return {row.part for row in matched_df.select(self._part).distinct().collect()}

    def _commit(self, partition_dirs: dict[str, str], notes: dict) -> None:
        manifest = f"manifest-{int(self._manifest.removeprefix('manifest-')) + 1:010}"
        notes = self.notes | notes
        self._folder.write_text(
            manifest, json.dumps({"parts": partition_dirs, "notes": notes}) + "\n"
        )
        self._own.add(manifest)
        outdated = self._own - {
            manifest,
            self._manifest,
            *partition_dirs.values(),
            *self._homes.values(),
        }
        self._manifest, self._homes, self.notes = manifest, partition_dirs, notes
        for name in outdated:
            self._folder.remove(name)
            self._own.remove(name)


class ChangeLog:
    """A log of incremental changes with tiered compaction, backed by a ``StoredTable``.

    ``resolve`` reduces changes to the current rows. Every eighth append is compacted with the previous seven,
    every 64th with the previous 63, and so on. Each row is therefore rewritten only a few times, and a reader opens
    a few dozen directories at most. Files are sorted by ``key``, the lookup column.
    """

    _FAN_IN = 8
    _FEW_KEYS = 200

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        resolve: Resolver = lambda rows: rows,
    ):
        self.table = StoredTable(
            spark, path, make_schema(schema, append=LONG), col("append"), [key]
        )
        self._key, self._resolve = key, resolve

    def changes(self, append_ids: Collection[str] | None = None) -> DataFrame:
        return self.table.read(append_ids).drop("append")

    def read(self) -> DataFrame:
        return self._resolve(self.changes())

    def read_for(self, rows: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``rows``, including null. Small key sets use filter pushdown."""
        key = col(self._key)
        lookup_keys = rows.select(key.alias("wanted")).distinct()
        if len(key_rows := lookup_keys.take(self._FEW_KEYS + 1)) > self._FEW_KEYS:
            return self._resolve(
                self.changes().join(lookup_keys, key.eqNullSafe(col("wanted")), "semi")
            )
        values = [value for (value,) in key_rows if value is not None]
        return self._resolve(
            self.changes().filter(
                key.isin(values) | (key.isNull() & (len(values) < len(key_rows)))
            )
        )

    def append(
        self, rows: DataFrame, expire: Resolver = lambda rows: rows, **notes
    ) -> None:
        """Append ``rows``, compacting when due. ``expire`` may drop expired rows from the data this call writes."""
        append_id, span = self.table.notes.get("appends", 0) + 1, 1
        while append_id % (span * self._FAN_IN) == 0:
            span *= self._FAN_IN
        to_compact = [
            part for part in self.table.locations if int(part) > append_id - span
        ]
        existing = self.changes(to_compact)
        compacted = expire(self._resolve(rows.select(existing.columns).union(existing)))
        self.table.replace(
            compacted.withColumn("append", lit(append_id).cast("long")),
            to_compact,
            appends=append_id,
            **notes,
        )
