"""Exact Jaccard verification of candidate buckets of any size, without materialising pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.ragged import Ragged, find_run_starts
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
    to_numpy,
    rebatch_by_key,
)
from ordermill.llm.dedup.differences import SymmetricDifferences
from ordermill.operators.joins import join_totals
from ordermill.workspace import release

# Broadcast up to this many tile assignments (about 100 MB) to avoid a shuffle of the shingle sets.
_MAX_BROADCAST_ASSIGNMENTS = 1_000_000


def find_verified_links(
    members: DataFrame, shingle_sets: DataFrame, percent: int, tile_shingles: int
) -> DataFrame:
    """Return edges (``one``, ``other``) connecting the groups of similar documents in each bucket.

    ``members`` has columns ``bucket``, ``key``, ``size``, ``group`` and ``probe``; ``shingle_sets``
    has ``key`` and ``shingles``. Each probe is compared with every member of its bucket that is in
    a different group. A task emits only the edges that merge two groups locally, so it outputs
    fewer edges than it has documents.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles, groups, is_probe = to_numpy(batch, "tile", "group", "probe")
            shingles = Ragged.from_arrow(batch["shingles"], np.uint64)
            links = []
            for start, end in pairwise([*find_run_starts(tiles), len(batch)]):
                tile = slice(start, end)
                links += _iter_spanning_links(
                    shingles.rows(tile), groups[tile], is_probe[tile], percent
                )
            yield {"one": [src for src, _ in links], "other": [dst for _, dst in links]}

    assignments = materialize_and_free_shuffle(_tiles(members, tile_shingles), "seats")
    should_broadcast = assignments.count() <= _MAX_BROADCAST_ASSIGNMENTS
    assigned_sets = shingle_sets.join(
        F.broadcast(assignments) if should_broadcast else assignments, "key"
    )
    by_tile = assigned_sets.drop("key").repartition("tile").sortWithinPartitions("tile")
    links = materialize_and_free_shuffle(
        map_partitions(by_tile, verify_partition, "one long, other long"), "links"
    )
    release(assignments)
    return links


def prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Drop members that cannot reach the similarity threshold with any member of another group.

    Pages that share a template create large buckets without being near-duplicates. To bound the
    similarity, a document's intersection is limited to its shingles that also occur in another
    group, and any match has at least the bucket's ``smallest`` size. Computing this bound takes
    linear time, whereas pairwise comparison is quadratic.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, _ in iter_chunks(batches, "shingles"):
            shingles = Ragged.from_arrow(batch["shingles"], np.int64)
            keys, groups = (
                np.repeat(ids, shingles.lengths)
                for ids in to_numpy(batch, "key", "group")
            )
            yield {"key": keys, "group": groups, "shingle": shingles.values}

    documents = members.select("key", "group").distinct().join(shingle_sets, "key")
    exploded = map_partitions(
        documents, explode_shingles, "key long, group long, shingle long"
    )
    cross_group_flags = exploded.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("spread")
    )
    shared_counts = (
        join_totals(exploded, cross_group_flags.where("spread"), "shingle")
        .groupBy("key")
        .count()
    )
    min_union_size = F.col("size") + F.greatest(
        F.col("smallest") - F.col("count"), F.lit(0)
    )
    return (
        members.join(shared_counts, "key")
        .where(100 * F.col("count") >= percent * min_union_size)
        .drop("count")
    )


def _tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each bucket into a tile grid, with probe blocks as rows and member blocks as columns.

    Each probe is replicated to every tile in its row, and each member to every tile in its column.
    """

    def count_blocks(sizes: Column) -> Column:
        return F.least(F.ceil(F.sum(sizes) / tile_shingles), F.count(sizes))

    grids = members.groupBy("bucket").agg(
        count_blocks(F.when(F.col("probe"), F.col("size"))).alias("rows"),
        count_blocks(F.col("size")).alias("columns"),
    )
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    row_index = F.pmod(F.xxhash64("key"), num_rows)
    col_index = F.pmod(F.xxhash64("key"), num_cols)
    row_cells = F.sequence(row_index * num_cols, row_index * num_cols + num_cols - 1)
    col_cells = F.sequence(col_index, num_rows * num_cols - 1, num_cols)
    cells = F.when(F.col("probe"), F.array_union(row_cells, col_cells)).otherwise(
        col_cells
    )
    return (
        join_totals(members, grids.where(num_rows > 0), "bucket")
        .withColumn("cell", F.explode(cells))
        .select(
            F.xxhash64("bucket", "cell").alias("tile"),
            "key",
            "group",
            (F.col("probe") & (F.floor(F.col("cell") / num_cols) == row_index)).alias(
                "probe"
            ),
        )
    )


def _iter_spanning_links(
    shingle_sets: Ragged, groups: np.ndarray, is_probe: np.ndarray, percent: int
) -> Iterator[tuple[int, int]]:
    differences, sizes, groups = (
        SymmetricDifferences(shingle_sets),
        shingle_sets.lengths,
        groups.copy(),
    )
    can_match = 100 * (sizes - differences.unshared) >= percent * sizes

    for probe in np.flatnonzero(is_probe & can_match):
        is_candidate = can_match & (groups != groups[probe])
        if not is_candidate.any():
            return
        # |A| + |B| - |A ^ B| is twice the intersection; |A| + |B| + |A ^ B| is twice the union.
        size_sums = sizes + sizes[probe]
        diff_sizes = differences.to(probe)
        is_similar = is_candidate & (
            100 * (size_sums - diff_sizes) >= percent * (size_sums + diff_sizes)
        )
        if is_similar.any():
            matched_groups = np.unique(groups[is_similar])
            yield from (
                (int(groups[probe]), group) for group in matched_groups.tolist()
            )
            groups[np.isin(groups, matched_groups)] = groups[probe]
