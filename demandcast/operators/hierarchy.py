"""Label and parent resolution for a product hierarchy whose items may have conflicting attributes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.config import Level
from demandcast.functions.text import clean_label


def explode_levels(
    df: DataFrame, levels: Sequence[Level], **column_builders: Callable[[Level], Column]
) -> DataFrame:
    """Explode each row into one per level with a non-null code, adding ``level, code`` and a column per builder."""
    level_structs = [
        F.struct(
            F.lit(level.name).alias("level"),
            F.col(level.code_column).alias("code"),
            *(
                build_column(level).alias(name)
                for name, build_column in column_builders.items()
            ),
        )
        for level in levels
    ]
    return df.select("*", F.inline(F.array(*level_structs))).filter(
        F.col("code").isNotNull()
    )


def build_label_lookup(items_df: DataFrame) -> DataFrame:
    """Return ``key, label`` using each key's minimum name, cleaned, so that spelling variants never split a series."""
    return items_df.groupBy("key").agg(clean_label(F.min("name")).alias("label"))


def get_sku_parents(item_master_df: DataFrame) -> DataFrame:
    """Return ``key, class_code, dept_code`` per SKU, taking the minimum of each code across the SKU's items."""
    by_sku = item_master_df.filter(F.col("sku").isNotNull()).groupBy(
        F.col("sku").alias("key")
    )
    return by_sku.agg(
        F.min("class_code").alias("class_code"), F.min("dept_code").alias("dept_code")
    )


def audit_labels(item_master_df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return each code's label and counts of its items, distinct names and parents. Order ``levels`` bottom-up."""
    parent_by_level = dict(zip(levels, levels[1:]))
    exploded_df = explode_levels(
        item_master_df,
        levels,
        name=lambda level: F.col(level.name_column),
        parent=lambda level: (
            F.col(parent_by_level[level].code_column)
            if level in parent_by_level
            else F.lit(None).cast("bigint")
        ),
    )
    return exploded_df.groupBy("level", "code").agg(
        clean_label(F.min("name")).alias("label"),
        F.count("*").alias("item_count"),
        F.count_distinct("name").alias("name_count"),
        F.count_distinct("parent").alias("parent_count"),
    )
