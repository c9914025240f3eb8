"""Per-key running aggregates that stay parallel under heavy key skew."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    lit,
    unix_micros,
    when,
)

from hailgrid.functions import ColumnOrName, regression
from hailgrid.operators import skew
from hailgrid.schemas import TIMESTAMP

_MAX_EXACT_DOUBLE_INT = 2**53


@dataclass(frozen=True)
class Fold:
    """An associative aggregation.

    ``total`` aggregates row-level values. ``merge_over`` replaces a column of values or partial aggregates with
    their aggregate over a window frame. Both ignore nulls.
    """

    total: Callable[[Column], Column]
    merge_over: Callable[[DataFrame, str, WindowSpec], DataFrame]

    @classmethod
    def of(cls, agg_func: Callable[[Column], Column]) -> "Fold":
        return cls(
            agg_func,
            lambda df, name, window: df.withColumn(
                name, agg_func(col(name)).over(window)
            ),
        )


SUM = Fold.of(F.sum)
MIN = Fold.of(F.min)
MAX = Fold.of(F.max)
MOMENTS = Fold(
    lambda moments: regression.aggregate_moments(moments["mean_x"], moments["mean_y"]),
    regression.merge_over,
)


def preceding_rows_window(
    keys: Sequence[str | Column], order_cols: Sequence[str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_prefix_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    fold: Fold,
    keys: Sequence[str],
    order_cols: Sequence[str],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col``: the aggregate of ``value`` over all preceding rows with the same ``keys``, or null if none.

    A plain window would sort each key in a single task. Instead, hot keys are range-bucketed on ``order_cols``,
    which must be non-null numbers or timestamps. Each bucket is reduced to a partial aggregate, and the partials of
    all earlier buckets enter its window as one carry-in row. Other keys use a single bucket, so the data is shuffled
    once. Null keys are treated like any other key.

    ``initial_state`` has the columns ``keys`` and ``output_col``, and holds the aggregate of data preceding ``df``.
    """
    bucketed_df, is_hot, hot_buckets = _bucket_hot_keys(
        df.withColumn(output_col, value), keys, order_cols[0]
    )
    if hot_buckets and len(order_cols) > 1:
        # Where many rows tie on the first order column, split the bucket further on the second.
        in_hot_bucket = col("_slice").isin(hot_buckets)
        tiebreaker = col(order_cols[1])
        bounds = skew.find_range_bounds(
            bucketed_df.filter(in_hot_bucket), tiebreaker, skew.choose_num_buckets(df)
        )
        refined_bucket = col("_slice").cast("long") * (len(bounds) + 1) + when(
            in_hot_bucket, col("_within")
        ).otherwise(0)
        bucketed_df = (
            skew.with_range_bucket(bucketed_df, "_within", tiebreaker, bounds)
            .withColumn("_slice", refined_bucket)
            .drop("_within")
        )
    combined_df = _with_carry_in_rows(
        bucketed_df, output_col, fold, keys, is_hot, initial_state
    )
    aggregated_df = fold.merge_over(
        combined_df, output_col, preceding_rows_window([*keys, "_slice"], order_cols)
    )
    return aggregated_df.filter("_is_input").drop("_slice", "_is_input")


def with_prefix_aggregate_as_of(
    df: DataFrame,
    output_col: str,
    value: Column,
    fold: Fold,
    keys: Sequence[str],
    time_col: ColumnOrName,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Like ``with_prefix_aggregate``, but over the rows whose ``time_col`` is strictly earlier.

    Rows with the same timestamp are excluded from each other's aggregates. A hot timestamp, such as one caused by
    a burst of duplicates, can therefore get its own bucket and be salted.
    """
    timed_df = df.withColumns({"_instant": unix_micros(time_col), output_col: value})
    bucketed_df, is_hot, hot_buckets = _bucket_hot_keys(timed_df, keys, "_instant")
    combined_df = _with_carry_in_rows(
        bucketed_df, output_col, fold, keys, is_hot, initial_state
    )
    partition_cols = [*keys, "_slice"]
    if hot_buckets:
        num_salts = when(
            col("_slice").isin(hot_buckets), skew.choose_num_buckets(df)
        ).otherwise(1)
        row_salts = when(col("_is_input"), array("_salt")).otherwise(
            skew.all_salts(num_salts)
        )
        combined_df = combined_df.withColumn(
            "_salt", skew.deterministic_salt(df, num_salts)
        ).withColumn("_salt", explode(row_salts))
        partition_cols.append("_salt")
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_instant")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        fold.merge_over(combined_df, output_col, window)
        .filter("_is_input")
        .select(*df.columns, output_col)
    )


def _bucket_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> tuple[DataFrame, Column, list[int]]:
    """Return ``df`` with a ``_slice`` bucket id, a hot-key predicate, and the buckets holding a single hot value."""
    sort_key = (
        unix_micros(order_col)
        if df.schema[order_col].dataType == TIMESTAMP
        else col(order_col)
    )
    stats = skew.measure_skew(df, keys, sort_key)
    hot_values = [
        bound
        for bound, count in Counter(stats.cuts).items()
        if count > 1 and abs(bound) < _MAX_EXACT_DOUBLE_INT
    ]
    bounds = sorted(
        {*stats.cuts, *(math.nextafter(bound, math.inf) for bound in hot_values)}
    )
    return (
        skew.with_range_bucket(df, "_slice", sort_key, bounds),
        stats.is_hot,
        [bounds.index(bound) + 1 for bound in hot_values],
    )


def _with_carry_in_rows(
    df: DataFrame,
    output_col: str,
    fold: Fold,
    keys: Sequence[str],
    is_hot: Column,
    initial_state: DataFrame | None,
) -> DataFrame:
    """Flag input rows with ``_is_input`` and add a carry-in row per key and ``_slice`` aggregating all earlier data."""
    bucketed_df = df.withColumn("_slice", when(is_hot, col("_slice")).otherwise(0))
    partials_df = (
        bucketed_df.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(fold.total(col(output_col)).alias(output_col))
    )
    if initial_state is not None:
        partials_df = partials_df.unionByName(
            initial_state.withColumn("_slice", lit(-1))
        )
    carry_in_df = fold.merge_over(
        partials_df, output_col, preceding_rows_window(keys, ["_slice"])
    ).filter(col("_slice") > 0)
    if initial_state is not None:
        carry_in_df = carry_in_df.unionByName(
            initial_state.withColumn("_slice", lit(0))
        )
    return bucketed_df.withColumn("_is_input", lit(True)).unionByName(
        carry_in_df, allowMissingColumns=True
    )


def running_reduce(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_col: str
) -> DataFrame:
    """Add ``total``: the per-key running sum of integer ``amount_col``, including the current row. Nulls count as 0."""
    amount = coalesce(col(amount_col).cast("long"), lit(0))
    prefix_sum_df = with_prefix_aggregate(df, "total", amount, SUM, keys, [order_col])
    return prefix_sum_df.withColumn("total", coalesce("total", lit(0)) + amount)


def running_reduce_from_final_totals(
    df: DataFrame,
    final_totals: DataFrame,
    keys: Sequence[str],
    order_col: str,
    amount_col: str,
) -> DataFrame:
    """Like ``running_reduce`` for the tail of a longer feed, working backwards from each key's final ``total``."""
    reversed_df = df.withColumn("_backwards", bitwise_not(order_col))
    negated_amount = -col(amount_col).cast("long")
    return with_prefix_aggregate(
        reversed_df, "total", negated_amount, SUM, keys, ["_backwards"], final_totals
    ).drop("_backwards")


def running_best(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Keep each key's first row and every row that sets a new minimum of ``value_col``, adding ``previous_best``.

    Ties and null values are dropped. ``initial_state`` provides ``previous_best`` for previously seen keys.
    """
    value = col(value_col)
    previous_best = col("previous_best")
    prefix_min_df = with_prefix_aggregate(
        df.filter(value.isNotNull()),
        "previous_best",
        value,
        MIN,
        keys,
        order_cols,
        initial_state,
    )
    return prefix_min_df.filter(previous_best.isNull() | (value < previous_best))
