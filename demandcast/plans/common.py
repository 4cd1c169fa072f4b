"""Helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.times import is_before


def rename_key_to_sku(df: DataFrame) -> DataFrame:
    """Rename the operators' ``key`` column to ``sku``."""
    return df.withColumnRenamed("key", "sku")


def split_by_cutoffs(
    df: DataFrame, timestamp_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into batches before, between and after the ascending ``cutoffs`` on a timestamp column."""
    predicates = [
        F.lit(False),
        *(is_before(F.col(timestamp_col), cutoff) for cutoff in cutoffs),
        F.lit(True),
    ]
    return [
        df.filter(~before_start & before_end)
        for before_start, before_end in pairwise(predicates)
    ]
