"""Tests for near-duplicate detection, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.core.ragged import Ragged
from ordermill.llm.dedup import verification
from ordermill.llm.dedup.differences import SymmetricDifferences
from ordermill.llm.dedup.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from ordermill.llm.dedup.superminhash import draw_slot_candidates, compute_signatures
from ordermill.llm.dedup.union_find import union_edges
from ordermill.llm.dedup.verification import prune_candidates
from tests.llm.corpora import (
    make_edge_case_rows,
    reference_shingles,
    plain_words,
    generate_text,
    table,
    words,
)


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_near_duplicates(rows, width):
    shingles = {
        doc_id: reference_shingles(plain_words(text), width) for doc_id, text in rows
    }
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingles.items(), 2)
        if (overlap := len(a & b)) and 100 * overlap >= 80 * (len(a) + len(b) - overlap)
    ]
    labels = brute_force_components(shingles, edges)
    return sorted(
        (key, len(shingles[key]), label, key == label) for key, label in labels.items()
    )


def make_near_duplicate_rows():
    """Build exact duplicates, near-threshold variants, a long transitive chain and templated pages."""
    rng = random.Random(3)
    texts = [generate_text(1, 50)] * 60 + [
        generate_text(1, 50).upper().replace(" ", "\t")
    ]
    for i in range(70):
        variant = words(2, 120)
        for position in rng.sample(range(120), rng.randint(1, 3)):
            variant[position] = f"edit{i}"
        texts.append(" ".join(variant))
    texts += [" ".join(words(3, 400)[8 * step :][:100]) for step in range(25)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + n, 6 + n)}" for n in range(50)
    ]
    texts += ["two words", "Two  words", "two words more", "", None, " "]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.lists(st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=30), max_size=4)
)
def test_early_termination_matches_full_permutation_signature(sets):
    size = 8
    rows = [np.array(sorted(elements), np.uint64) for elements in sets]
    for elements, signature in zip(
        rows, compute_signatures(Ragged.of_rows(rows, np.uint64), size)
    ):
        candidates = [[] for _ in range(size)]
        for element in elements[:, None]:
            slots = list(range(size))
            for rank in range(size):
                [candidate], [swap_index] = draw_slot_candidates(element, rank, size)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                candidates[slots[rank]].append(candidate)
        assert signature.tolist() == list(map(min, candidates))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(2_000, 30), dtype=np.uint64)
    left_signatures = compute_signatures(Ragged.of_rows(unions[:, :20], np.uint64), 128)
    right_signatures = compute_signatures(Ragged.of_rows(unions[:, 5:], np.uint64), 128)
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.004)
    assert estimates.var() < 0.6 * 0.5 * 0.5 / 128


@given(
    st.lists(
        st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1, max_size=40
    )
)
def test_union_find_matches_brute_force(edges):
    nodes, roots = union_edges(*np.array(edges).T)
    assert dict(zip(nodes, roots)) == brute_force_components(nodes, edges)


@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=9))
def test_symmetric_difference_sizes_are_exact(sets):
    differences = SymmetricDifferences(
        Ragged.of_rows([np.uint64(sorted(elements)) for elements in sets], np.uint64)
    )
    for i, elements in enumerate(sets):
        assert differences.to(i).tolist() == [len(elements ^ other) for other in sets]
        other_sets = sets[:i] + sets[i + 1 :]
        assert differences.unshared[i] == len(elements.difference(*other_sets))


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(4, tile_shingles=500, links_per_task=40)],
)
def test_groups_match_brute_force_regardless_of_bucket_tiling(spark, similarity):
    rows = make_near_duplicate_rows()
    actual = find_near_duplicate_groups(table(spark, rows), similarity).collect()
    assert sorted(actual) == brute_force_near_duplicates(rows, similarity.shingle_words)


def test_large_group_not_connected_by_pivots_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    def make_variant(doc_id):
        """Build a variant similar only to the ~5% of variants that share two edit positions."""
        rng, tokens = random.Random(doc_id), words(2, 200)
        for position in rng.sample(range(5, 195, 10), 3):
            tokens[position] = f"edit{doc_id}"
        return " ".join(tokens)

    def spy_on_tiles(members, tile_shingles, original_tiles=verification._tiles):
        tile_row_counts.append(original_tiles(members, tile_shingles).count())
        return original_tiles(members, tile_shingles)

    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(400)]
    tile_row_counts = []
    monkeypatch.setattr(verification, "_tiles", spy_on_tiles)
    actual = find_near_duplicate_groups(
        table(spark, rows), SimilarityConfig(tile_shingles=2_000)
    ).collect()
    assert sorted(actual) == brute_force_near_duplicates(rows, 5)
    pivot_row_count, *later_row_counts = tile_row_counts
    assert len(later_row_counts) > 1 and sum(later_row_counts) < 4 * pivot_row_count


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 4))

    rows = [
        (1, make_text("a", 100)),
        (2, make_text("a", 80)),
        (3, make_text("b", 100)),
        (4, make_text("b", 79)),
    ]
    docs_df = table(spark, rows)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4]


def test_prunes_templated_pages_without_pairwise_comparison(spark):
    page_bodies = [range(1_000 * page, 1_000 * page + 15) for page in (1, 2, 3, 4, 4)]
    shingle_rows = [
        (key, np.uint64([*range(85), *body]).tobytes())
        for key, body in enumerate(page_bodies)
    ]
    members_df = spark.range(5).selectExpr(
        "id key", "id group", "100 size", "100 smallest"
    )
    candidates_df = prune_candidates(
        members_df, spark.createDataFrame(shingle_rows, "key long, shingles binary"), 80
    )
    assert sorted(row.key for row in candidates_df.collect()) == [3, 4]


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (None, generate_text(2, 70)),
        (12, generate_text(4, 59_000)),
    ]
    actual = find_near_duplicate_groups(table(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    duplicates = Counter(
        (row.doc_id, row.component_id) for row in actual if not row.kept
    )
    assert duplicates == Counter([(5, 5), (None, 5), (12, 10)])
    assert all(row.doc_id == row.component_id for row in actual if row.kept)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(table(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, shop):
    rows = queries.read_corpus_table(spark, shop).select("doc_id", "text").collect()
    assert sorted(
        queries.near_duplicates(spark, shop).collect()
    ) == brute_force_near_duplicates(rows, 4)
