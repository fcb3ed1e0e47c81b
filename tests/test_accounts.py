"""Tests for detecting duplicate customer accounts. All names are synthetic."""

from __future__ import annotations

import random
import re
from itertools import permutations, product
from pathlib import Path

from pyspark.sql import functions as F

from ordermill.accounts import queries
from ordermill.accounts.matching import propose_merges
from ordermill.accounts.similar_names import find_similar_customer_names
from ordermill.functions.names import strip_common_affixes, tokenise_name
from ordermill.schemas import CUSTOMERS
from ordermill.sources.tables import read_table
from tests.building import table
from tests.comparing import collect_sorted_rows, run_sql

LINK_SCHEMA = "customer_id bigint, linked_customer_id bigint"


def is_within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    is_substitution = len(shorter) == len(longer)
    return shorter[prefix_length + is_substitution :] == longer[prefix_length + 1 :]


def brute_force_similar_accounts(accounts: list[tuple]) -> list[tuple]:
    normalised_accounts = [
        (customer_id, normalised_name, country)
        for customer_id, name, country in accounts
        if country is not None
        if (normalised_name := re.sub(" +", " ", (name or "").lower().strip(" ")))
    ]
    matches_by_customer: dict[int, list[tuple[int, bool]]] = {}
    for (customer_id, name, country), (
        other_id,
        other_name,
        other_country,
    ) in permutations(normalised_accounts, 2):
        if country == other_country and is_within_one_edit(name, other_name):
            matches_by_customer.setdefault(customer_id, []).append(
                (other_id, name == other_name)
            )
    return sorted(
        (
            customer_id,
            len(matches),
            sum(is_exact for _, is_exact in matches),
            min(matches)[0],
        )
        for customer_id, matches in matches_by_customer.items()
    )


def test_similar_names_match_brute_force_on_small_alphabet(spark):
    rng = random.Random(11)
    names = ["".join(rng.choices("aaAb 🛒", k=rng.randrange(9))) for _ in range(500)]
    for length in (15, 16, 17, 63, 64, 65, 20_000):
        long_name = "".join(rng.choices("abż", k=length))
        for index in (0, length // 2, length - 1):
            names += [
                long_name,
                long_name[:index] + long_name[index + 1 :],
                f"{long_name[:index]}x{long_name[index + 1 :]}",
            ]
    names += ["a" * 40_000, "a" * 40_001, "a" * 20_000 + "b" + "a" * 20_000] * 2
    customer_ids = rng.sample(range(-50, 5000), len(names) + 1)
    countries = rng.choices(["PL"] * 8 + ["pl", None], k=len(customer_ids))
    accounts = list(zip(customer_ids, [*names, None], countries))
    actual_df = find_similar_customer_names(table(spark, CUSTOMERS, accounts))
    assert collect_sorted_rows(actual_df) == brute_force_similar_accounts(accounts)


def test_similar_names_match_brute_force_on_sample_data(spark, shop):
    _, accounts = run_sql("FROM shop_customers", shop)
    assert collect_sorted_rows(
        queries.similar_customer_names(spark, shop)
    ) == brute_force_similar_accounts(accounts)


def test_name_variants_normalise_to_same_tokens(spark):
    variants = [
        "Żaneta Shulga",
        " ZANETA\u00a0 SHULGA 🛒",
        "Z\u0307aneta Shul'ga",
        "Занета Шульга",
    ]
    names_df = table(spark, "name string", [[variant] for variant in variants])
    assert collect_sorted_rows(names_df.select(tokenise_name("name")).distinct()) == [
        (["zaneta", "shulga"],)
    ]


def test_proposes_merges_for_unlinked_duplicates(spark):
    rng = random.Random(2)

    def generate_name() -> str:
        return "".join(
            rng.choice("bdklmnrstvz") + rng.choice("aeiou") for _ in range(4)
        ).title()

    def make_name_variant(first: str, last: str) -> str:
        cyrillic = f"{first} {last}".lower().translate(
            str.maketrans("abdeklmo", "абдеклмо")
        )
        typo = f"{first} {last[:3]}{last[4:]}"
        return rng.choice(
            [f"{last}, {first}", f"{first} {last}".upper(), typo, cyrillic]
        )

    customers = {
        n: (generate_name(), generate_name(), rng.choice(["PL", "DE", "FR"]))
        for n in range(400)
    }
    duplicate_links = {1000 + n: n for n in range(200)}
    accounts = [
        (n, f"{first} {last}", country)
        for n, (first, last, country) in customers.items()
    ]
    accounts += [
        (
            duplicate_id,
            make_name_variant(*customers[original_id][:2]),
            customers[original_id][2],
        )
        for duplicate_id, original_id in duplicate_links.items()
    ]
    accounts += [
        (2000 + n, f"{customers[n][0]} {customers[n][1]}", "SE")
        for n in range(300, 360)
    ]
    accounts += [
        (3000 + n, rng.choice(["Guest", "Guest", "", None]), "PL") for n in range(400)
    ]
    accounts += [(4000, "x" * 200_000, "PL"), (4001, "x" * 199_999 + "y", "PL")]
    confirmed_links = dict(rng.sample(sorted(duplicate_links.items()), 120))
    transitive_pair, rejected_pair, *unlinked_pairs = sorted(
        duplicate_links.items() - confirmed_links.items()
    )

    long_name_pairs = {(4001, 4000)}
    for case_index, (length, edit_template, relative_position) in enumerate(
        product((42, 60, 100, 20_000), ("", "y", "y{}"), (0, 0.3, 0.999))
    ):
        name = "".join(rng.choices("abdeklmo", k=length))
        edit_index, original_id = int(relative_position * length), 5000 + case_index
        edited_name = (
            name[:edit_index]
            + edit_template.format(name[edit_index])
            + name[edit_index + 1 :]
        )
        accounts += [(original_id, name, "PL"), (original_id + 100, edited_name, "PL")]
        long_name_pairs.add((original_id + 100, original_id))

    other_links = [
        (transitive_pair[0], 9999),
        (9999, transitive_pair[1]),
        (5, 399),
        (6, None),
    ]
    proposals_df = propose_merges(
        table(spark, CUSTOMERS, accounts),
        table(spark, LINK_SCHEMA, [*confirmed_links.items(), *other_links]),
        table(
            spark, "customer_id bigint, other_customer_id bigint", [rejected_pair[::-1]]
        ),
    )
    distances = {row[:2]: row.name_distance for row in proposals_df.collect()}
    assert distances.keys() == {*unlinked_pairs, *long_name_pairs}
    assert {distances[pair] for pair in long_name_pairs} == {1}


def test_strip_common_affixes_preserves_edit_distance(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aaż🛒", k=rng.randrange(12))) for _ in range(40)]
    pairs_df = table(spark, "a string, b string", product(texts, repeat=2))
    stripped_col = strip_common_affixes(F.col("a"), F.col("b"))
    pairs_df = pairs_df.withColumn("parts", stripped_col).select("*", "parts.*")
    for row in pairs_df.select(
        "*", F.levenshtein("a", "b"), F.levenshtein("one", "other")
    ).collect():
        assert row[-2] == row[-1]
        assert not any(
            row.one[index] == row.other[index]
            for index in (0, -1)
            if row.one and row.other
        )


def test_merges_recover_held_out_links_and_avoid_rejected_pairs(spark, shop):
    larger_sf_dir = str(Path(shop).with_name("sf0.1"))
    # Staff also link accounts with unrelated names, which name matching cannot recover.
    _, held_out_links = run_sql(
        r"""
        WITH accounts AS (
            SELECT *, regexp_extract_all(lower(full_name), '\pL+') AS words,
                regexp_matches(full_name, '\p{Cyrillic}') AS cyrillic
            FROM shop_customers WHERE length(full_name) BETWEEN 9 AND 200
        ), pairs AS (
            SELECT greatest(customer_id, linked_customer_id) AS new,
                least(customer_id, linked_customer_id) AS old
            FROM account_links GROUP BY ALL HAVING new > old AND max(minute(linked_at)) < 20
        )
        SELECT new, old, CASE
            WHEN a.words <> b.words AND list_sort(a.words) = list_sort(b.words) THEN 'reordered'
            WHEN a.cyrillic <> b.cyrillic AND a.country = b.country
                AND abs(length(a.full_name) - length(b.full_name)) <= 1 THEN 'transliterated'
            WHEN levenshtein(lower(a.full_name), lower(b.full_name)) <= 3 THEN 'retyped' END
        FROM pairs JOIN accounts a ON a.customer_id = new JOIN accounts b ON b.customer_id = old
        """,
        larger_sf_dir,
    )
    known_links_df = read_table(spark, larger_sf_dir, "account_links").where(
        F.minute("linked_at") >= 20
    )
    proposals_df = propose_merges(
        read_table(spark, larger_sf_dir, "shop_customers"), known_links_df
    )
    proposed_pairs = set(
        collect_sorted_rows(proposals_df, "customer_id", "merge_into_id")
    )
    for variant_type in ("retyped", "reordered", "transliterated"):
        expected_pairs = {
            pair[:2] for pair in held_out_links if pair[2] == variant_type
        }
        print(
            f"{variant_type}: {len(expected_pairs & proposed_pairs)} of {len(expected_pairs)}"
        )
        assert len(expected_pairs) > 10 and len(
            expected_pairs & proposed_pairs
        ) >= 0.85 * len(expected_pairs)

    rejections = collect_sorted_rows(
        read_table(spark, larger_sf_dir, "account_rejections").dropna()
    )
    rejected_pairs = {
        (max(left_id, right_id), min(left_id, right_id))
        for left_id, right_id, _ in rejections
    }
    assert len(rejected_pairs & proposed_pairs) < 0.02 * len(rejected_pairs)


def test_proposes_no_merges_without_links(spark, awkward):
    customers_df = read_table(spark, awkward, "shop_customers")
    assert propose_merges(customers_df, table(spark, LINK_SCHEMA, [])).collect() == []
