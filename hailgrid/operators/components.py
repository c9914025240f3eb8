"""Connected components of graphs whose nodes are grid squares and whose edges connect nearby squares."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_set, explode, when

from hailgrid.functions import floor_div
from hailgrid.workspace import relabel_as_utc, materialize

_ROWS_PER_BAND = 32


def forward_neighbours(square_col: str, width: int, radius: int) -> Column:
    """Return an array of the higher-numbered squares within ``radius`` columns and rows.

    Neighbours beyond the left or right boundary of the grid are null.
    """
    x = col(square_col) % width
    offsets = [
        (dx, dy)
        for dy in range(radius + 1)
        for dx in range(-radius, radius + 1)
        if (dy, dx) > (0, 0)
    ]
    return array(
        *(
            when(x.between(-dx, width - 1 - dx), col(square_col) + (dy * width + dx))
            for dx, dy in offsets
        )
    )


def _label_components(links: pa.Table) -> pa.Table:
    """Label each ``node`` of the edges ``a``-``b`` with its ``root``, the smallest node in its connected component.

    The remaining columns identify the graph. All graphs are processed together, using hooking and pointer jumping.
    """
    keys = links.drop_columns(["a", "b"])
    graph_ids = np.unique(
        np.stack([key.cast(pa.int64()) for key in keys.columns]),
        axis=1,
        return_inverse=True,
    )[1].ravel()
    squares = np.stack([links["a"], links["b"]])
    _, first_idx, edges = np.unique(
        (graph_ids * (squares.max() + 1) + squares).ravel(),
        return_index=True,
        return_inverse=True,
    )
    edges = edges.reshape(2, -1)
    root = np.arange(len(first_idx))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    nodes = squares.ravel()[first_idx]
    return (
        relabel_as_utc(keys.take(first_idx % len(links)))
        .append_column("node", [nodes])
        .append_column("root", [nodes[root]])
    )


def _label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _label_components(pa.table(batch)).to_batches()


def with_component(
    squares: DataFrame,
    square_col: str,
    links: DataFrame,
    keys: Sequence[str],
    width: int,
) -> DataFrame:
    """Add ``component``: the smallest square reachable from each square through any number of ``links``.

    ``links`` is an edge list with the ``keys`` that identify the graph and the endpoints ``a`` and ``b``. Tasks first
    find local components within batches of nearby edges. Only the overlaps, where two local components share a square,
    are then merged per graph. The number of local components containing a square is bounded by its degree.
    """
    links = links.select(*keys, "a", "b")
    schema = links.toDF(*keys, "node", "root").schema.toNullable()
    partitioned = links.repartition(
        *keys, floor_div("a", width * _ROWS_PER_BAND)
    ).sortWithinPartitions(*keys, "a")
    local_labels = partitioned.mapInArrow(_label_batches, schema).groupBy(*keys, "node")
    nodes = materialize(
        local_labels.agg(
            F.min("root").alias("piece"), collect_set("root").alias("pieces")
        )
    )
    overlaps = (
        nodes.select(*keys, col("piece").alias("a"), explode("pieces").alias("b"))
        .filter("a <> b")
        .distinct()
    )
    merged = (
        overlaps.groupBy(*keys)
        .applyInArrow(_label_components, schema)
        .withColumnRenamed("node", "piece")
    )
    labels = nodes.join(merged, [*keys, "piece"], "left").select(
        *keys,
        col("node").alias(square_col),
        coalesce("root", "piece").alias("component")
    )
    return squares.join(labels, [*keys, square_col], "left").withColumn(
        "component", coalesce("component", square_col)
    )
