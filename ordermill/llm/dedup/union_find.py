"""Connected components of linked documents, computed with union-find."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.core.tasks import (
    Columns,
    map_partitions,
    materialize_and_free_shuffle,
    to_numpy,
)
from ordermill.operators.components import connected_components
from ordermill.workspace import release


def find_component_roots(links: DataFrame, links_per_task: int) -> DataFrame:
    """Return each non-root ``key`` with its ``root``, the smallest key in its component.

    ``links`` is an edge list with columns ``one`` and ``other``. It is repartitioned to about
    ``links_per_task`` edges per task, and each partition is reduced to a path-compressed forest.
    Forests from multiple partitions are merged by star contraction.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if partition := list(batches):
            keys, roots = union_edges(
                *to_numpy(pa.Table.from_batches(partition), "one", "other")
            )
            yield {"key": keys[keys != roots], "root": roots[keys != roots]}

    num_partitions = max(1, math.ceil(links.count() / links_per_task))
    forests = map_partitions(
        links.repartition(num_partitions), reduce_partition, "key long, root long"
    )
    forests = materialize_and_free_shuffle(forests, "forests")
    if num_partitions == 1:
        return forests
    roots = connected_components(forests, "key", "root")
    release(forests)
    return roots.withColumnRenamed("node", "key")


def union_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component.

    Each iteration attaches the larger root of every edge to the smaller, then compresses all paths.
    """
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    return nodes, nodes[parents]
