"""Distributed connected components for graphs of any size and topology.

Alternates two steps, as in Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): partition edges by
their larger endpoint and contract them into stars, then redirect each edge to its smaller endpoint's minimum neighbour.
A large component's root is always the smaller endpoint, so its edges never need to be shuffled to a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from hailgrid.llm.plumbing import to_record_batch
from hailgrid.operators.skew import LookupTable
from hailgrid.schemas import LONG, make_schema
from hailgrid.workspace import IterationCheckpoint

EDGE_SCHEMA = make_schema(node=LONG, root=LONG)


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component, sorted by node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    has_parent = root != np.arange(len(nodes))
    return np.stack([nodes[has_parent], nodes[root[has_parent]]])


def contract_edges(
    edge_chunks: Iterable[np.ndarray], at_once: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Contract 2-by-n edge arrays into ``EDGE_SCHEMA`` batches with the same connectivity, using a bounded buffer."""
    buffer, buffer_size = [], 0
    for chunk in edge_chunks:
        buffer.append(chunk)
        buffer_size += chunk.shape[1] + 1
        if buffer_size >= at_once:
            star_edges = _to_star_edges(np.hstack(buffer))
            yield to_record_batch(EDGE_SCHEMA, *star_edges[:, :-1])
            # Carry over the last node: in sorted input, it may have more edges in the next chunk.
            buffer, buffer_size = [star_edges[:, -1:]], 0
    if buffer:
        yield to_record_batch(EDGE_SCHEMA, *_to_star_edges(np.hstack(buffer)))


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(np.stack([batch["node"], batch["root"]]) for batch in batches)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per ``node``, with the smallest node in its component as ``root``.

    ``edges`` must match ``EDGE_SCHEMA`` with ``root < node``. Root nodes have no row of their own in the result.
    """
    checkpoint = IterationCheckpoint(edges.sparkSession)
    while True:
        edges = checkpoint.replace(edges)
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("root")).toDF("root", "parent"), ["root"]
        )
        edges_with_parent = parents.join(edges)
        edge_count, unresolved_count = edges_with_parent.agg(
            count("*"), count("parent")
        ).first()
        if edge_count == parents.row_count and not unresolved_count:
            return edges
        updated_edges = edges_with_parent.select(
            "node", coalesce("parent", "root").alias("root")
        )
        edges = (
            updated_edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_batches, EDGE_SCHEMA)
        )
