"""Least-squares linear regression from *moments*: a struct of sufficient statistics for ``(x, y)`` observations.

Moments are mergeable, so a fit can be updated incrementally without the original observations. They are centred on
the mean because raw sums of squares suffer catastrophic cancellation when the ``x`` values are close together.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    lit,
    regr_sxx,
    regr_sxy,
    struct,
    try_divide,
    when,
)

from hailgrid.functions import ColumnOrName, as_column
from hailgrid.schemas import DOUBLE, LONG, make_schema

MOMENTS = make_schema(
    n=LONG,
    mean_x=DOUBLE,
    mean_y=DOUBLE,
    sxx=DOUBLE,
    sxy=DOUBLE,
    min_x=DOUBLE,
    max_x=DOUBLE,
)

# A line is only fitted when the range of x exceeds this threshold.
MIN_X_RANGE = 0.001


def _moments_struct(*values: Column) -> Column:
    return struct(
        *(value.alias(name) for name, value in zip(MOMENTS.names, values, strict=True))
    )


def observation_moments(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the moments of a single observation, or null if ``y`` is null."""
    x, y = as_column(x), as_column(y)
    return when(
        y.isNotNull(),
        _moments_struct(lit(1).cast("long"), x, y, lit(0.0), lit(0.0), x, x),
    )


def aggregate_moments(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate a group's rows with non-null ``y`` into moments. Return null if there are no such rows."""
    x = when(as_column(y).isNotNull(), as_column(x))
    moments = _moments_struct(
        count(x), avg(x), avg(y), regr_sxx(y, x), regr_sxy(y, x), F.min(x), F.max(x)
    )
    return when(count(x) > 0, moments)


def merge_over(rows: DataFrame, column: str, window: WindowSpec) -> DataFrame:
    """Replace ``column`` with its moments merged over ``window``, whose frame must start at unbounded preceding.

    For numerical stability, sums are shifted by the partition's first mean, which is within every frame's data range.
    """
    moments, shift = col(column), col("_pivot")
    first_mean = first(moments["mean_x"], ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = moments["mean_x"] - shift
    agg_exprs = {
        "_n": F.sum(moments["n"]),
        "_x": F.sum(moments["n"] * offset),
        "_y": F.sum(moments["n"] * moments["mean_y"]),
        "_xx": F.sum(moments["sxx"] + moments["n"] * offset * offset),
        "_xy": F.sum(moments["sxy"] + moments["n"] * offset * moments["mean_y"]),
        "_min": F.min(moments["min_x"]),
        "_max": F.max(moments["max_x"]),
    }
    n, x, y, xx, xy, min_x, max_x = map(col, agg_exprs)
    merged = _moments_struct(
        n, shift + x / n, y / n, xx - x * x / n, xy - x * y / n, min_x, max_x
    )
    return (
        rows.withColumn("_pivot", first_mean)
        .withColumns({name: expr.over(window) for name, expr in agg_exprs.items()})
        .withColumn(column, when(n.isNotNull(), merged))
        .drop("_pivot", *agg_exprs)
    )


def can_fit_line(moments: ColumnOrName, min_observations: int = 2) -> Column:
    moments = as_column(moments)
    return (moments["n"] >= min_observations) & (
        moments["max_x"] - moments["min_x"] > MIN_X_RANGE
    )


def fit_line(moments: ColumnOrName, min_observations: int = 2) -> Column:
    """Return an ``(intercept, slope)`` struct, or null if the sample size or the range of ``x`` is too small."""
    moments = as_column(moments)
    slope = try_divide(moments["sxy"], moments["sxx"])
    intercept = moments["mean_y"] - slope * moments["mean_x"]
    return when(
        can_fit_line(moments, min_observations),
        struct(intercept.alias("intercept"), slope.alias("slope")),
    )


def evaluate_line(line: ColumnOrName, x: ColumnOrName) -> Column:
    line = as_column(line)
    return line["intercept"] + line["slope"] * as_column(x)
