"""Find accounts with names within edit distance 1, exactly and without enumerating pairs.

Two distinct names are one edit apart if deleting the same position from both gives the same
string, or if deleting a character from one gives the other. Names are therefore grouped by
deletion variant, and match counts are derived from the group aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import null_to_zero
from ordermill.functions.names import normalise_name, delete_char_at
from ordermill.operators.joins import join_totals
from ordermill.workspace import materialize

_DIGEST_LENGTH = 64


def find_similar_customer_names(customers: DataFrame) -> DataFrame:
    """Return match counts and the lowest matching id for each account with a same-country match."""
    accounts = (
        customers.where(F.col("country").isNotNull())
        .select("customer_id", "country", normalise_name("full_name").alias("name"))
        .where(F.col("name") != "")
    )
    # Deduplicate to one row per country and name, identified by the lowest customer id.
    names = accounts.groupBy("country", "name").agg(
        F.min("customer_id").alias("name_id"), F.count("*").alias("holders")
    )
    names = materialize(names, "names")

    same_name_accounts = accounts.join(
        names.where(F.col("holders") > 1), ["country", "name"]
    )
    later_accounts = same_name_accounts.where(F.col("customer_id") != F.col("name_id"))
    second_lowest_ids = later_accounts.groupBy("name_id").agg(
        F.min("customer_id").alias("equal_id")
    )
    first_accounts = names.join(second_lowest_ids, "name_id", "left")
    all_accounts = first_accounts.withColumn(
        "customer_id", F.col("name_id")
    ).unionByName(later_accounts.withColumn("equal_id", F.col("name_id")))
    exact_match_count = F.col("holders") - 1
    return (
        join_totals(all_accounts, _aggregate_one_edit_matches(names), "name_id", "left")
        .select(
            "customer_id",
            (exact_match_count + null_to_zero("near")).alias("matches"),
            exact_match_count.alias("equal_matches"),
            F.least("equal_id", "near_id").alias("first_match_id"),
        )
        .where(F.col("matches") > 0)
    )


def _aggregate_one_edit_matches(names: DataFrame) -> DataFrame:
    """For each name, return the count and lowest id of accounts at edit distance exactly 1.

    Names that share a deletion variant differ from it by one character, so the alphabet size and
    name length bound the size of every window partition below.
    """
    position, name = F.col("position"), F.col("name")
    variant = delete_char_at(name, position)
    # Deleting either 'n' from 'anna' gives 'ana', so count only the first deletion in a run.
    char, previous_char = (F.substring(name, position - offset, 1) for offset in (0, 1))
    is_repeated_char = (position > 1) & (char == previous_char)
    deletions = (
        find_deletion_positions(names, "country")
        .select(
            "country",
            "name_id",
            "holders",
            "position",
            ((position > 0) & ~is_repeated_char).alias("shortens"),
            F.when(F.length(variant) < _DIGEST_LENGTH, variant)
            .otherwise(F.sha2(variant, 256))
            .alias("remainder"),
        )
        .repartition("country", "remainder")
        .distinct()
    )
    variant_window = Window.partitionBy("country", "remainder")
    position_window = Window.partitionBy("country", "remainder", "position").orderBy(
        "name_id"
    )
    is_original = position == 0
    is_first_deletion = F.col("shortens")

    def aggregate_indel_matches(agg_func, col_name: str) -> Column:
        longer = agg_func(F.when(is_first_deletion, F.col(col_name))).over(
            variant_window
        )
        shorter = agg_func(F.when(is_original, F.col(col_name))).over(variant_window)
        return F.when(is_original, longer).when(is_first_deletion, shorter)

    unbounded_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    substitution_count = F.sum("holders").over(unbounded_window) - F.col("holders")
    min_preceding_id = F.min("name_id").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    substitution_id = F.coalesce(
        min_preceding_id, F.lead("name_id").over(position_window)
    )
    return (
        deletions.select(
            "name_id",
            (
                substitution_count
                + null_to_zero(aggregate_indel_matches(F.sum, "holders"))
            ).alias("near"),
            F.least(substitution_id, aggregate_indel_matches(F.min, "name_id")).alias(
                "near_id"
            ),
        )
        .where(F.col("near") > 0)
        .groupBy("name_id")
        .agg(F.sum("near").alias("near"), F.min("near_id").alias("near_id"))
    )


def find_deletion_positions(names: DataFrame, *group_cols: str) -> DataFrame:
    """Return one row per name and candidate deletion position, where 0 means no deletion.

    ``names`` must have ``name_id`` and ``name`` columns. Names are compared within ``group_cols``.
    Trying every position is quadratic in name length, so each name is split into about
    sqrt(length) segments, and a segment is searched only if another name has the same prefix and
    suffix around it. Each name is also split as if it were one character shorter, to align with
    names of that length. Hash collisions only add extra candidate positions.
    """
    name, size, width, prefix_len, suffix_len = map(
        F.col, ("name", "size", "width", "head", "tail")
    )
    context_hash = F.xxhash64(
        *group_cols,
        size,
        prefix_len,
        F.left(name, prefix_len),
        F.right(name, suffix_len),
    )
    segments = (
        names.withColumn("size", F.explode(F.array(F.length(name), F.length(name) - 1)))
        .withColumn("width", F.sqrt(size).cast("int") + 1)
        .withColumn(
            "head",
            F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), width)),
        )
        .withColumn("tail", F.greatest(size - prefix_len - width, F.lit(0)))
        .withColumn("is_longer", F.length(name) > size)
        .select("name_id", "head", "tail", "is_longer", context_hash.alias("context"))
    )
    is_longer = F.col("is_longer")
    shared_contexts = (
        segments.groupBy("context")
        .agg(
            F.count_if(is_longer).alias("longer"),
            F.count_if(~is_longer).alias("of_size"),
        )
        .where((F.col("of_size") > 0) & (F.col("of_size") + F.col("longer") > 1))
    )

    # Inside a run of repeated characters, a deletion gives the same variant as an earlier one.
    end = F.length(name) - suffix_len
    segment = F.substring(name, prefix_len, end - prefix_len + 1)
    inside_run = (prefix_len > 0) & (
        F.replace(segment, F.left(segment, F.lit(1))) == ""
    )
    should_search = F.when(is_longer, ~inside_run).otherwise(F.col("of_size") > 1)
    positions = F.when(should_search, F.sequence(prefix_len + 1, end)).otherwise(
        F.array()
    )
    return (
        join_totals(segments, shared_contexts, "context")
        .join(names, "name_id")
        .withColumn("position", F.explode(F.array_prepend(positions, 0)))
    )
