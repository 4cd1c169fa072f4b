"""Consecutive global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.sources.workspace import checkpoint

# monotonically_increasing_id stores the row's index within its partition in these low bits and the partition ID above.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a consecutive row number that starts at 1 and follows ``order_by``.

    Each range partition numbers its own rows and is offset by the sizes of the preceding partitions. The checkpoint
    fixes the range boundaries, which Spark chooses by sampling. Only one count per partition is collected.
    """
    indexed_df = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return indexed_df.withColumn(
        output_col, partition_offset + F.col(output_col) % (1 << _ROW_BITS)
    )
