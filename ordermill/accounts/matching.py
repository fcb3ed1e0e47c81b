"""Propose account merges using a model trained on staff-confirmed links.

1. Normalisation: names are tokenised into plain Latin words, removing differences in case,
   accents and script.
2. Blocking: accounts are blocked on their name variants and the single-character deletions of
   those variants. Block members with the same country and deletion position are equidistant from
   any other member, and ties go to the oldest account. The oldest can therefore represent the
   group, keeping comparisons linear in the number of accounts even if a third are named 'Guest'.
3. Scoring: a logistic regression predicts which candidate pairs staff link. Only some duplicates
   are labelled, so the predicted probability is divided by its mean over linked pairs, as in Elkan
   and Noto, "Learning Classifiers from Only Positive and Unlabeled Data" (KDD 2008).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.accounts.similar_names import find_deletion_positions
from ordermill.functions.names import (
    strip_common_affixes,
    tokenise_name,
    delete_char_at,
)
from ordermill.models.learning import fit_logistic
from ordermill.operators.changes import get_latest_per_key
from ordermill.operators.components import connected_components
from ordermill.operators.joins import join_totals
from ordermill.workspace import materialize

log = logging.getLogger(__name__)

# The model's edit distance feature is capped at this value.
_MAX_NAME_DISTANCE = 4


def propose_merges(
    customers: DataFrame,
    links: DataFrame,
    rejections: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each likely duplicate account with the older account it should be merged into.

    Names can be any length, and ``name_distance`` is their exact edit distance. Pairs that staff
    have rejected or already linked, directly or transitively, are excluded.
    """
    profiles = materialize(_build_profiles(customers, links), "name-profiles")
    pairs = materialize(
        _add_pair_features(_generate_candidate_pairs(profiles), profiles),
        "account-pairs",
    )

    distance = F.col("name_distance")
    words_contained = F.col("words_contained")
    features = [
        distance == 1,
        (distance > 1) & words_contained,
        F.when(
            (distance > 1) & ~words_contained,
            F.least(distance, F.lit(_MAX_NAME_DISTANCE)),
        ).otherwise(0),
        F.col("same_country"),
        F.col("country_unknown"),
        F.log("namesakes"),
        F.col("letters") < 6,
    ]
    link_probability = fit_logistic(pairs, features, F.col("confirmed"))
    label_frequency = pairs.where("confirmed").agg(F.avg(link_probability)).first()[0]
    log.info(
        "estimated share of duplicate accounts that staff have linked: %s",
        label_frequency,
    )
    probability = (
        F.least(link_probability / label_frequency, F.lit(1.0))
        if label_frequency
        else F.lit(0.0)
    )

    matches = pairs.withColumn("match_probability", probability).where(
        probability >= threshold
    )
    if rejections is not None:
        id_cols = ["customer_id", "other_customer_id"]
        join_keys = ["customer_id", "merge_into_id"]
        rejected_pairs = rejections.select(F.greatest(*id_cols), F.least(*id_cols))
        matches = matches.join(rejected_pairs.toDF(*join_keys), join_keys, "left_anti")
    order_cols = ["confirmed", "match_probability", -F.col("merge_into_id")]
    best_matches = get_latest_per_key(matches, ["customer_id"], order_cols)
    return best_matches.where(~F.col("confirmed")).select(
        "customer_id",
        "merge_into_id",
        "match_probability",
        "name_distance",
        "same_country",
    )


def _build_profiles(customers: DataFrame, links: DataFrame) -> DataFrame:
    words = F.col("words")
    components = connected_components(links, "customer_id", "linked_customer_id")
    return (
        customers.join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("buyer"),
            F.coalesce(F.upper(F.trim("country")), F.lit("")).alias("country"),
            tokenise_name("full_name").alias("words"),
        )
        .withColumn("as_typed", F.array_join(words, ""))
        .withColumn("as_sorted", F.array_join(F.sort_array(words), ""))
    )


def _assign_blocks(profiles: DataFrame) -> DataFrame:
    """Return one row per account and shared block, with the deletion position in ``cut``."""
    words = F.col("words")
    name = F.col("name")
    deletion_pos = F.col("cut")
    bigrams = F.transform(words, lambda word, i: F.concat(word, F.get(words, i + 1)))
    variants = F.array_union(F.array("as_typed", "as_sorted"), F.array_compact(bigrams))
    account_variants = (
        profiles.where(F.col("as_typed") != "")
        .select("customer_id", "country", F.explode(variants).alias("name"))
        .withColumn("name_id", F.xxhash64(name))
    )
    names = materialize(
        account_variants.groupBy("name_id", "name").count(), "spellings"
    )
    deletions = (
        find_deletion_positions(names)
        .where("position > 0")
        .select(*names.columns, "position")
    )
    blocks = names.withColumn("cut", F.lit(0)).union(deletions)
    blocks = blocks.select(
        "name_id",
        "count",
        deletion_pos,
        F.xxhash64(delete_char_at(name, deletion_pos)).alias("block"),
    )
    blocks = materialize(blocks.distinct(), "spelling-cuts")

    # Most blocks have a single member. Filter them out first to reduce the shuffle.
    shared_blocks = (
        blocks.groupBy("block")
        .agg((F.sum("count") > 1).alias("shared"))
        .where("shared")
    )
    members = account_variants.join(
        blocks.join(shared_blocks, "block", "left_semi"), "name_id"
    )
    return members.select("block", deletion_pos, "country", "customer_id")


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each account with its blocks' oldest representatives, within and across countries."""
    members = materialize(_assign_blocks(profiles), "block-members")
    group_keys = ["block", "cut", "country"]

    def get_representative_ids(*partition_cols: str) -> list[Column]:
        """Return the oldest ids with the same deletion position, with no deletion, and overall."""
        block_window = Window.partitionBy("block", *partition_cols)
        return [
            F.min("oldest").over(Window.partitionBy("block", *partition_cols, "cut")),
            F.min(F.when(F.col("cut") == 0, F.col("oldest"))).over(block_window),
            F.min("oldest").over(block_window),
        ]

    candidate_ids = [*get_representative_ids("country"), *get_representative_ids()]
    groups = members.groupBy(group_keys).agg(F.min("customer_id").alias("oldest"))
    groups = groups.repartition("block").withColumn(
        "partners", F.array_distinct(F.array(candidate_ids))
    )
    return (
        members.join(groups, group_keys)
        .select("customer_id", F.explode("partners").alias("merge_into_id"))
        .where(F.col("merge_into_id") < F.col("customer_id"))
        .distinct()
    )


def _add_pair_features(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the model features and the staff-provided ``confirmed`` label to each pair."""
    name_counts = profiles.groupBy("as_sorted").agg(F.count("*").alias("namesakes"))
    profile_structs = join_totals(profiles, name_counts, "as_sorted").select(
        "customer_id", F.struct("*")
    )
    new = F.col("new")
    old = F.col("old")
    forms = ("as_typed", "as_sorted")
    diff_lengths = [
        F.greatest(F.length(f"{form}.one"), F.length(f"{form}.other")) for form in forms
    ]
    edit_distances = [F.levenshtein(f"{form}.one", f"{form}.other") for form in forms]
    # If one form differs in at most one position, the other cannot have a smaller edit distance.
    distance = F.when(F.least(*diff_lengths) <= 1, F.least(*diff_lengths)).otherwise(
        F.least(*edit_distances)
    )

    def is_word_subset(left: Column, right: Column) -> Column:
        return F.size(F.array_except(left["words"], right["words"])) == 0

    return (
        pairs.join(profile_structs.toDF("customer_id", "new"), "customer_id")
        .join(profile_structs.toDF("merge_into_id", "old"), "merge_into_id")
        .withColumns(
            {form: strip_common_affixes(new[form], old[form]) for form in forms}
        )
        .select(
            "customer_id",
            "merge_into_id",
            distance.alias("name_distance"),
            (is_word_subset(new, old) | is_word_subset(old, new)).alias(
                "words_contained"
            ),
            (new["country"] == old["country"]).alias("same_country"),
            (F.least(new["country"], old["country"]) == "").alias("country_unknown"),
            F.greatest(new["namesakes"], old["namesakes"]).alias("namesakes"),
            F.least(F.length(new["as_typed"]), F.length(old["as_typed"])).alias(
                "letters"
            ),
            (new["buyer"] == old["buyer"]).alias("confirmed"),
        )
    )
