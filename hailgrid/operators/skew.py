"""Mitigate data skew by distributing hot keys across tasks.

The sketches used here only affect partitioning. Results are exact regardless of estimation error.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hailgrid.operators.summaries import (
    frequent_items_sketch,
    quantile_bounds_sketch,
    row_count,
    summarize,
)
from hailgrid.workspace import materialize

BROADCAST_LIMIT_SETTING = "spark.hailgrid.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

_SLICES_PER_TASK = 4
_MOST_SLICES = 50_000


def choose_num_buckets(rows: DataFrame) -> int:
    """Choose a bucket count for ``rows`` so that hashing the buckets balances the shuffle partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(_SLICES_PER_TASK * num_partitions, _MOST_SLICES)


def find_range_bounds(
    rows: DataFrame, position: Column, num_buckets: int
) -> set[float]:
    """Return distinct bounds that split the non-null ``position`` into about ``num_buckets`` equal-frequency ranges."""
    if num_buckets < 2:
        return set()
    return set(
        summarize(
            rows, cuts=quantile_bounds_sketch(position, min(num_buckets, _MOST_SLICES))
        )
        .first()
        .cuts
    )


def with_range_bucket(
    rows: DataFrame, name: str, position: Column, cuts: Iterable[float]
) -> DataFrame:
    """Add the order-preserving bucket id ``name``: the number of distinct ``cuts`` at or below ``position``."""
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    if len(splits) == 2:
        return rows.withColumn(name, lit(0))
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="_range")
    bucketed_df = bucketizer.transform(
        rows.withColumn("_position", position.cast("double"))
    )
    return bucketed_df.withColumn(name, col("_range").cast("int")).drop(
        "_position", "_range"
    )


class SkewStats(NamedTuple):
    """Key skew statistics.

    ``weight`` is the number of buckets a row's key would fill, rounded up to a power of two. ``cuts`` holds the
    range bounds and may contain duplicates.
    """

    weight: Column
    cuts: list[float]

    @property
    def is_hot(self) -> Column:
        return self.weight > 1


def measure_skew(
    rows: DataFrame, keys: Sequence[str], position: Column | None = None
) -> SkewStats:
    """Detect the hot keys of ``rows`` and compute range bounds for ``position`` in a single pass."""
    num_buckets = choose_num_buckets(rows)
    key_hash = xxhash64(lit(0), *keys)
    bounds_kwargs = (
        {}
        if position is None
        else {"cuts": quantile_bounds_sketch(position, num_buckets)}
    )
    summary = summarize(
        rows,
        size=row_count(),
        frequent=frequent_items_sketch(key_hash, num_buckets),
        **bounds_kwargs,
    ).first()
    hashes_by_weight = defaultdict(list)
    for frequent_hash, count in summary.frequent:
        if count * num_buckets > summary.size:
            hashes_by_weight[
                2 ** math.ceil(math.log2(count * num_buckets / summary.size))
            ].append(frequent_hash)
    weight = coalesce(
        *(
            when(key_hash.isin(hashes), weight)
            for weight, hashes in hashes_by_weight.items()
        ),
        lit(1),
    )
    return SkewStats(weight, summary.cuts if bounds_kwargs else [])


def deterministic_salt(rows: DataFrame, num_salts: Column) -> Column:
    """Return a salt below ``num_salts`` that is stable across task retries. The partition id spreads duplicate rows."""
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return pmod(F.hash(spark_partition_id(), *hashable_cols), num_salts)


def all_salts(num_salts: Column) -> Column:
    return sequence(lit(0), num_salts - 1)


def _size_in_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in kind),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        size = aggregate(
            value,
            lit(16).cast("long"),
            lambda acc, x: acc + _size_in_bytes(x, kind.elementType),
        )
        return coalesce(size, lit(8))
    if isinstance(kind, MapType):
        raise TypeError(f"cannot measure a column of type {kind.simpleString()}")
    if isinstance(kind, (StringType, BinaryType)):
        return coalesce(octet_length(value), lit(0)) + 16
    return lit(8)


class LookupTable:
    """A materialised lookup table with few rows per key, for joining to data that may be skewed.

    If its estimated size is within the broadcast limit, it is broadcast and the other side is not shuffled.
    Otherwise each hot key is salted in proportion to its row count, and only its matching lookup rows are replicated.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.rows = materialize(table)
        self.keys = list(keys)
        row_bytes = sum(
            _size_in_bytes(col(field.name), field.dataType) for field in table.schema
        )
        self.row_count, total_bytes = self.rows.agg(
            F.count("*"), F.sum(row_bytes)
        ).first()
        broadcast_limit = int(
            table.sparkSession.conf.get(
                BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
            )
        )
        self.fits_broadcast = (total_bytes or 0) <= broadcast_limit

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table. Supports left, inner, semi and anti joins."""
        if self.fits_broadcast:
            return rows.join(broadcast(self.rows), self.keys, how)
        return salted_join(rows, self.rows, self.keys, how)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str = "shuffle_merge",
) -> DataFrame:
    """Join ``rows`` to a lookup table known to be too large to broadcast, salting the hot keys."""
    num_salts = measure_skew(rows, keys).weight
    salted_df = rows.withColumn("_salt", deterministic_salt(rows, num_salts))
    replicated_df = table.withColumn("_salt", explode(all_salts(num_salts)))
    return salted_df.join(replicated_df.hint(strategy), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a ``LookupTable`` that is used only once."""
    return LookupTable(table, keys).join(rows, how)
