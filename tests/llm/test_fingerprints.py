"""Tests for Order MinHash fingerprints."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm.core.hashing import mix64
from ordermill.llm.dedup.fingerprints import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
)
from tests.llm.corpora import make_edge_case_rows, generate_text, to_ragged, table


def brute_force_fingerprint(text, hasher):
    """Compute a reference fingerprint by re-ranking all (k-mer, occurrence) pairs for each slot."""

    def hash64(value, seed=0):
        return int(mix64(np.array([value % 2**64], np.uint64), seed)[0])

    data = text.encode()
    k = min(hasher.kmer_bytes, len(data))
    kmer_counts, occurrences = Counter(), []
    for offset in range(len(data) - k + 1):
        kmer = hash64(
            int.from_bytes(data[offset : offset + k].rjust(8, b"\0"), "little"), k
        )
        occurrences.append(
            (hash64(kmer >> 32 << 32 | kmer_counts[kmer]) >> 32 << 32, offset, kmer)
        )
        kmer_counts[kmer] += 1

    fingerprint = ""
    for slot in range(hasher.slots):
        slot_start = slot * ((2**64 - 1) // hasher.slots)
        ranked = (
            sorted(occurrences, key=lambda entry: (entry[0] - slot_start) % 2**64)
            * hasher.tuple_size
        )
        slot_hash = 0
        for _, kmer in sorted(entry[1:] for entry in ranked[: hasher.tuple_size]):
            slot_hash = hash64(slot_hash + kmer)
        fingerprint += f"{slot_hash % 2**16:04x}"
    return fingerprint


def compute_similarities(spark, original, variants, hasher=OrderMinHash(slots=512)):
    original_fp, *variant_fps = hasher.of_texts(to_ragged([original, *variants]))
    return list(
        spark.range(1)
        .select(
            [
                fingerprint_similarity(F.lit(original_fp), F.lit(fp))
                for fp in variant_fps
            ]
        )
        .first()
    )


@given(st.text("abé", min_size=1, max_size=50), st.integers(1, 8), st.integers(1, 3))
def test_fingerprints_match_brute_force(text, kmer_bytes, tuple_size):
    hasher = OrderMinHash(kmer_bytes, tuple_size, slots=8)
    assert hasher.of_texts(to_ragged(["before", text, "after"]))[
        1
    ] == brute_force_fingerprint(text, hasher)


def test_counts_kmer_occurrences_across_long_text():
    text = generate_text(1, 300) * 45
    hasher = OrderMinHash(slots=16)
    assert len(text) > 80_000
    assert hasher.of_texts(to_ragged([text])) == [brute_force_fingerprint(text, hasher)]


def test_similarity_decreases_with_edit_distance(spark):
    text = generate_text(1, 1_500)
    rng = random.Random(1)
    variants = [
        "".join(c for c in text if rng.random() >= rate)
        for rate in (0, 0.002, 0.02, 0.08)
    ]
    similarities = compute_similarities(
        spark, text, [*variants, generate_text(2, 1_500, "br")]
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert similarities[0] == 1 and similarities[1] > 0.85 and similarities[-1] < 0.01


def test_similarity_is_sensitive_to_order_repetition_and_suffix(spark):
    prefix = generate_text(1, 9_000)
    suffix = generate_text(2, 9_000, "br")
    variants = [
        suffix + prefix,
        (prefix + suffix) * 2,
        prefix + generate_text(3, 9_000, "zé"),
    ]
    swapped_sim, doubled_sim, new_suffix_sim = compute_similarities(
        spark, prefix + suffix, variants
    )
    assert 0.4 < swapped_sim < 0.6
    assert 0.15 < doubled_sim < 0.35
    assert 0.05 < new_suffix_sim < 0.2


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = fingerprint_documents(table(spark, make_edge_case_rows())).collect()
    expected = [
        (n, *OrderMinHash().of_texts(to_ragged([text or ""])))
        for n, text in make_edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in make_edge_case_rows()}
    )
    assert fingerprint_documents(table(spark, [])).collect() == []
