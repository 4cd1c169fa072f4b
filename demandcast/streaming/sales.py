"""Incrementally update the weekly series and their downstream tables from a sales stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from demandcast.jobs.incremental import AlertTable, ReadinessTable, WeeklySeriesTable
from demandcast.streaming.runner import start_foreach_batch


def start_sales_stream(
    sales: DataFrame,
    weekly_table: WeeklySeriesTable,
    output_dir: str,
    downstream_tables: Sequence[ReadinessTable | AlertTable] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Merge each ``sales`` micro-batch into ``weekly_table`` and pass affected SKU weeks to ``downstream_tables``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_weeks = weekly_table.apply(batch_id, batch_df)
        for table in downstream_tables:
            table.apply(batch_id, affected_weeks)

    return start_foreach_batch(sales, process_batch, output_dir, trigger_interval)
