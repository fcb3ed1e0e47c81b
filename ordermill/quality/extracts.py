"""Profile and compare extracts, each identified by its ``extracted_on`` date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import nan_to_null, null_to_zero
from ordermill.schemas import EXTRACT, EXTRACT_COLUMNS, TEXT, require_columns


def _nan_as_null(extracts: DataFrame) -> DataFrame:
    require_columns(extracts, [*EXTRACT_COLUMNS, "extracted_on"])
    return extracts.withColumn("total_amount", nan_to_null(extracts))


def profile_extract_columns(extracts: DataFrame) -> DataFrame:
    """Return null, blank and distinct counts and the top value's frequency per extract and column.

    All columns are profiled in a single scan, using one grouping set per column.
    """
    text_columns = [column.name for column in EXTRACT if column.dataType == TEXT]
    column_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in EXTRACT_COLUMNS)
    )
    grouping_sets = [["extracted_on", name] for name in EXTRACT_COLUMNS]
    value_counts = (
        _nan_as_null(extracts)
        .groupingSets(grouping_sets, "extracted_on", *EXTRACT_COLUMNS)
        .agg(column_name.alias("column_name"), F.count("*").alias("copies"))
    )
    frequency = F.col("copies")
    is_not_null = F.greatest(*(F.col(name).isNotNull() for name in EXTRACT_COLUMNS))
    return value_counts.groupBy("extracted_on", "column_name").agg(
        F.sum(frequency).alias("row_count"),
        null_to_zero(F.sum(F.when(~is_not_null, frequency))).alias("missing"),
        null_to_zero(
            F.sum(F.when(F.trim(F.coalesce(*text_columns)) == "", frequency))
        ).alias("blank"),
        F.count_if(is_not_null).alias("distinct_values"),
        null_to_zero(F.max(F.when(is_not_null, frequency))).alias("top_count"),
    )


def diff_extracts(extracts: DataFrame) -> DataFrame:
    """Return the orders added, dropped or changed in each extract relative to the previous one."""
    value_columns = [name for name in EXTRACT_COLUMNS if name != "order_id"]
    rows = _nan_as_null(extracts).withColumn("row", F.struct(*value_columns))

    # There is at most one extract per day, so the date lookup is small enough to broadcast.
    earlier_day = F.lag("extracted_on").over(Window.orderBy("extracted_on"))
    date_pairs = (
        extracts.select("extracted_on")
        .distinct()
        .withColumn("earlier_day", earlier_day)
    )
    date_lookup = date_pairs.dropna().select(
        F.col("extracted_on").alias("later_day"),
        F.explode(F.array("earlier_day", "extracted_on")).alias("extracted_on"),
    )
    is_later = F.col("extracted_on") == F.col("later_day")
    row_pairs = (
        rows.join(F.broadcast(date_lookup), "extracted_on")
        .groupBy("later_day", "order_id")
        .agg(
            F.first(F.when(~is_later, F.col("row")), ignorenulls=True).alias("old"),
            F.first(F.when(is_later, F.col("row")), ignorenulls=True).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in value_columns
    )
    change_kind = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("changed")
    )
    return row_pairs.where(~old.eqNullSafe(new)).select(
        F.col("later_day").alias("extracted_on"),
        "order_id",
        change_kind.alias("change_kind"),
        F.when(change_kind == "changed", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )
