"""Exact order statistics that, unlike Spark's built-in ``median``, never hold a whole group in memory."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from hailgrid.functions import floor_div
from hailgrid.operators.running import SUM, with_prefix_aggregate
from hailgrid.operators.skew import join_lookup
from hailgrid.workspace import materialize


def _with_preceding_count(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_prefix_aggregate(
        counts, "below", col("copies"), SUM, keys, ["value"]
    ).fillna({"below": 0})


def _contains_rank(rank: Column | int) -> Column:
    return (col("below") < rank) & (col("below") + col("copies") >= rank)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value_col`` per key as ``output_col``.

    Nulls are ignored, and keys with only nulls are omitted. For an even count, the two middle values are averaged.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = materialize(
        non_null.groupBy(*keys, col(value_col).alias("value")).agg(
            count("*").alias("copies")
        )
    )
    group_sizes = counts.groupBy(*keys).agg(F.sum("copies").alias("size"))
    ranked = join_lookup(
        _with_preceding_count(counts, keys), group_sizes, keys, "inner"
    )
    lower_rank = floor_div(col("size") + 1, 2)
    upper_rank = floor_div("size", 2) + 1
    return (
        ranked.filter(_contains_rank(lower_rank) | _contains_rank(upper_rank))
        .groupBy(*keys)
        .agg(avg("value").alias(output_col))
    )


def exact_quantile(
    df: DataFrame, value: Column, quantile: Fraction, weight: str | None = None
) -> int | None:
    """Return the ``value`` at rank ``ceil(quantile * n)`` in ascending order, or None for empty input.

    If given, ``weight`` names a column of frequency weights.
    """
    frequency = F.sum(weight) if weight else count("*")
    counts = materialize(
        df.groupBy(value.alias("value")).agg(frequency.alias("copies"))
    )
    total_count = counts.agg(F.sum("copies")).first()[0]
    if not total_count:
        return None
    return (
        _with_preceding_count(counts, [])
        .filter(_contains_rank(math.ceil(quantile * total_count)))
        .agg(F.min("value"))
        .first()[0]
    )
