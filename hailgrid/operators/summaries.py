"""Table-level summaries computed with mergeable sketches."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
)

_MERGE_PARTITIONS = 1000


class Sketch(NamedTuple):
    """A two-stage aggregate: ``build`` computes partial sketches and ``finish`` merges them into the result."""

    build: Column
    finish: Callable[[Column], Column]


def summarize(rows: DataFrame, **sketches: Sketch) -> DataFrame:
    """Return a single row with the result of each sketch.

    Sketches are merged in two stages. A plain ``agg`` could send the sketches of a million tasks to a single task.
    """
    partial_aggs = [sketch.build.alias(name) for name, sketch in sketches.items()]
    partials = (
        rows.groupBy(spark_partition_id() % _MERGE_PARTITIONS)
        .agg(*partial_aggs)
        .select(*sketches)
    )
    # Merging fails in a task with no input sketches, so run the final stage as one task and add an empty sketch.
    merge_input = partials.union(
        rows.filter(lit(False)).agg(*partial_aggs)
    ).repartition(1)
    return merge_input.agg(
        *(sketch.finish(col(name)).alias(name) for name, sketch in sketches.items())
    )


def row_count() -> Sketch:
    return Sketch(count("*"), lambda counts: coalesce(F.sum(counts), lit(0)))


def frequent_items_sketch(item: Column, k: int) -> Sketch:
    """Build a Misra-Gries sketch that returns the ``k`` most frequent values as an array of ``(item, count)``.

    Counts are never underestimated, and are overestimated by at most ``0.33 / k`` of the total row count.
    """
    max_items_tracked = lit(8 * k)

    def finish(sketches: Column) -> Column:
        merged = call_function("approx_top_k_combine", sketches, max_items_tracked)
        return call_function("approx_top_k_estimate", merged, lit(k))

    return Sketch(
        call_function("approx_top_k_accumulate", item, max_items_tracked), finish
    )


def quantile_bounds_sketch(value: Column, num_buckets: int) -> Sketch:
    """Build a KLL sketch that returns an array of range bounds for a numeric or timestamp column.

    The bounds split the column into about ``num_buckets`` ranges with similar row counts.
    """
    sketch_size = min(max(2 * num_buckets, 200), 65_535)
    probabilities = expr(
        f"array({', '.join(str(i / num_buckets) for i in range(1, num_buckets))})"
    ).cast("array<double>")

    def finish(sketches: Column) -> Column:
        merged = kll_merge_agg_double(sketches, sketch_size)
        bounds = kll_sketch_get_quantile_double(merged, probabilities)
        return when(kll_sketch_get_n_double(merged) > 0, bounds).otherwise(array())

    return Sketch(kll_sketch_agg_double(value.cast("double"), sketch_size), finish)
