"""Detect near-duplicate documents with locality-sensitive hashing (LSH).

1. Compute a SuperMinHash signature for each document's set of word shingles. Documents with
   identical sets form an equivalence class, represented from here on by its first member.
2. Split signatures into bands; documents that match in a band share a bucket. Each bucket is keyed
   by its smallest document, the pivot, which merges most buckets that hold the same duplicates.
3. Compare each pivot with the rest of its bucket using the full shingle sets. This takes linear
   work and connects most duplicate groups, regardless of their size.
4. If a bucket still spans several components, compare the documents outside the largest one with
   the rest. When there are many, each is first compared within a small sub-bucket, and only
   unmatched ones move on to larger sub-buckets and finally the whole bucket. No candidate link is
   missed.
5. Run union-find over the links to get the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.core.documents import keyed
from ordermill.llm.core.hashing import distinct, hash_shingles, hash_words
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.core.tasks import (
    Columns,
    iter_chunks,
    map_partitions,
    materialize_and_free_shuffle,
)
from ordermill.llm.dedup.superminhash import hash_bands, compute_signatures
from ordermill.llm.dedup.union_find import find_component_roots
from ordermill.llm.dedup.verification import prune_candidates, find_verified_links
from ordermill.operators.joins import build_id_lookup, join_totals
from ordermill.workspace import release

# The sub-buckets of an oversized bucket grow by this factor on each pass.
_PART_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Each document is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased and words split on ASCII whitespace. Two documents are linked if the Jaccard
    similarity of their sets, as a percentage, is at least ``percent``.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``:
    by default 3 in a million at 0.8, and 7 in a billion at 0.85. Reduce ``band_rows`` for a lower
    ``percent``. ``tile_shingles`` and ``links_per_task`` limit task size without affecting results.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 1 << 18
    links_per_task: int = 1 << 20

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError("all settings must be positive, and percent at most 100")

    def sets(self, texts: Ragged) -> Ragged:
        """Return the distinct shingle hashes of each text in ascending order."""
        return distinct(hash_shingles(hash_words(texts), self.shingle_words))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` marks
    exactly one row with that id per component. A text with too few words is treated as a single
    shingle. Null and blank texts have no shingles and are never linked. Rows with the same id are
    separate documents, and only one is kept if they are similar. Null ids sort last. Empty input
    produces no rows.
    """
    components = _find_components(keyed(docs), config)
    component_ids = components.where("key = root").select(
        "root", F.col("doc_id").alias("component_id")
    )
    return components.join(component_ids, "root").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        "component_id",
        (F.col("key") == F.col("root")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, preserving all columns."""
    keyed_docs = keyed(docs)
    duplicate_keys = build_id_lookup(
        _find_components(keyed_docs, config).where("key != root"), "key"
    )
    return keyed_docs.join(duplicate_keys, "key", "anti").select("row.*")


def _find_components(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's ``key``, ``doc_id``, ``size`` and ``root`` (its component's min key)."""
    sketches = _compute_sketches(keyed_docs, config)
    representatives = sketches.where("size > 0").groupBy("digest")
    representatives = representatives.agg(
        F.min("key"), F.first("size"), F.first("bands")
    )
    representatives = materialize_and_free_shuffle(
        representatives.toDF("digest", "key", "size", "bands"), "classes"
    )
    members = _assign_buckets(representatives)
    shingle_sets = _compute_shingle_sets(
        keyed_docs.join(build_id_lookup(members, "key"), "key", "semi"), config
    )

    pivot_candidates = members.selectExpr("*", "key AS group", "key = bucket AS probe")
    links = find_verified_links(
        pivot_candidates, shingle_sets, config.percent, config.tile_shingles
    )
    roots = find_component_roots(links, config.links_per_task)
    roots = _merge_components(
        members.where("key != bucket"), roots, shingle_sets, config
    )

    digest_roots = representatives.join(roots, "key", "left").selectExpr(
        "digest", "nvl(root, key) AS root"
    )
    components = sketches.join(digest_roots, "digest", "left")
    components = materialize_and_free_shuffle(
        components.selectExpr("key", "doc_id", "size", "nvl(root, key) AS root"),
        "groups",
    )
    release(sketches, representatives, members, shingle_sets, links)
    return components


def _compute_sketches(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_chunks(batches):
            shingle_sets = config.sets(texts)
            signatures = compute_signatures(
                shingle_sets, config.bands * config.band_rows
            )
            yield {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "size": shingle_sets.lengths,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "bands": list(hash_bands(signatures, config.band_rows).view(np.int64)),
            }

    schema = "key long, doc_id long, size long, digest binary, bands array<long>"
    texts = keyed_docs.select("key", "row.doc_id", "row.text")
    return materialize_and_free_shuffle(
        map_partitions(texts, sketch_partition, schema), "sketches"
    )


def _assign_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``key``, ``size`` and ``bucket`` (the pivot's key), excluding singleton buckets."""
    banded = representatives.select(F.explode("bands").alias("band"), "key", "size")
    pivots = banded.groupBy("band").agg(
        F.count("*").alias("count"),
        F.min_by("key", F.struct("size", "key")).alias("bucket"),
    )
    members = join_totals(banded, pivots.where("count > 1"), "band")
    return materialize_and_free_shuffle(
        members.select("bucket", "key", "size").distinct(), "buckets"
    )


def _compute_shingle_sets(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Recompute candidates' shingle sets, which sketches omit because they are larger than the text."""

    def shingle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, texts in iter_chunks(batches):
            yield {"key": batch["key"], "shingles": config.sets(texts).to_arrow()}

    shingle_sets = map_partitions(
        keyed_docs.select("key", "row.text"),
        shingle_partition,
        "key long, shingles binary",
    )
    return materialize_and_free_shuffle(shingle_sets, "shingles")


def _merge_components(
    members: DataFrame,
    roots: DataFrame,
    shingle_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Merge all linked components that share a bucket and return the updated ``roots``.

    Comparing every probe with every member is quadratic, so oversized buckets are salted into
    sub-buckets that are searched independently. Each link found leaves fewer probes for the next
    pass, which uses larger sub-buckets. A bucket is done only once it has been searched unsplit.
    """
    sub_bucket_shingles = config.tile_shingles
    is_oversized = F.col("parts") > 1
    has_oversized = True
    while has_oversized:
        unresolved = _find_unresolved_members(members, roots, sub_bucket_shingles)
        candidates = unresolved.where(~is_oversized)
        members = unresolved.where(is_oversized)
        if has_oversized := not members.isEmpty():
            members = materialize_and_free_shuffle(
                prune_candidates(members, shingle_sets, config.percent), "crowded"
            )
            salt = F.pmod(F.xxhash64("bucket", "key", "parts"), F.col("parts"))
            salted = members.withColumn("bucket", F.xxhash64("bucket", salt))
            candidates = candidates.unionByName(salted)
        links = find_verified_links(
            candidates, shingle_sets, config.percent, config.tile_shingles
        )
        roots = find_component_roots(links.union(roots), config.links_per_task)
        release(unresolved, links)
        sub_bucket_shingles *= _PART_GROWTH_FACTOR
    return roots


def _find_unresolved_members(
    members: DataFrame, roots: DataFrame, sub_bucket_shingles: int
) -> DataFrame:
    """Return members of multi-component buckets, marking all but the largest component as probes.

    ``parts`` is the bucket's total probe shingle count divided by ``sub_bucket_shingles``, rounded up.
    """
    labeled = members.join(roots, "key", "left")
    labeled = labeled.selectExpr("bucket", "key", "size", "nvl(root, key) AS group")
    weight = F.col("weight")
    unresolved_buckets = (
        labeled.groupBy("bucket", "group")
        .agg(F.sum("size").alias("weight"), F.min("size").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.max_by("group", F.struct(weight, "group")).alias("largest"),
            F.ceil((F.sum(weight) - F.max(weight)) / sub_bucket_shingles).alias(
                "parts"
            ),
            F.min("smallest").alias("smallest"),
        )
        .where("parts > 0")
    )
    unresolved = join_totals(labeled, unresolved_buckets, "bucket").selectExpr(
        "*", "group != largest AS probe"
    )
    return materialize_and_free_shuffle(unresolved, "unsettled")
