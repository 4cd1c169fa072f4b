"""Parse and process request lists: ordered ``line_no, key`` entries whose keys may be blank, unknown or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.text import (
    split_csv_fields,
    split_csv_records,
    csv_unquote,
    parse_code,
)
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.skew import salted_lookup
from demandcast.sources.csv_records import POSITION_COLUMNS, split_into_records
from demandcast.sources.sizes import is_auto_broadcastable
from demandcast.sources.workspace import checkpoint

# Spark collects the rows of a limit into a single partition, which is the fastest option up to this size.
MAX_ENTRIES_IN_ONE_TASK = 100_000
# Approximate maximum number of characters of an uploaded file to parse at once.
SPLIT_CHARS = 4 << 20


def distinct_requested_keys(entries: DataFrame) -> DataFrame:
    """Return the distinct non-null requested keys. Deduplicating before a join prevents skew from hot keys."""
    return entries.select("key").filter(F.col("key").isNotNull()).distinct()


def filter_requested(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the rows whose key is requested. Duplicate requests do not produce duplicate rows."""
    keys = entries.select("key")
    # Spark splits a skewed partition only if both sides of the join get a new shuffle.
    return df.join(
        (
            keys
            if is_auto_broadcastable(keys)
            else distinct_requested_keys(keys).hint("rebalance")
        ),
        "key",
        "left_semi",
    )


def flag_requested(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the boolean column ``requested``."""
    flags = distinct_requested_keys(entries).withColumn("requested", F.lit(True))
    return df.join(flags, "key", "left").withColumn(
        "requested", F.col("requested").isNotNull()
    )


def limit_requests(entries: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` entries, or all if ``None``. Blank, unknown and duplicate entries count toward it."""
    if limit is None:
        return entries
    if limit <= MAX_ENTRIES_IN_ONE_TASK:
        return entries.orderBy("line_no").limit(limit)
    return (
        with_global_row_number(entries, ["line_no"], "position")
        .filter(F.col("position") <= limit)
        .drop("position")
    )


def find_entries_without_forecast(entries: DataFrame, report: DataFrame) -> DataFrame:
    """Return the entries whose key is not in ``report``, including blanks and duplicates."""
    reported_keys = report.select("key", F.lit(True).alias("done"))
    flagged = salted_lookup(entries, reported_keys, "key", ["line_no"], "left")
    return flagged.filter(F.col("done").isNull()).select("line_no", "key")


def explain_backlog(
    entries: DataFrame, statuses: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the entries that get no forecast, with a ``reason``. ``statuses`` has ``key, status`` for every known key."""
    if limit is not None:
        status = F.when(
            (F.col("status") == "ok") & ~F.col("requested"), "over_limit"
        ).otherwise(F.col("status"))
        statuses = flag_requested(statuses, limit_requests(entries, limit)).select(
            "key", status.alias("status")
        )
    with_status = salted_lookup(entries, statuses, "key", ["line_no"], "left")
    reason = F.when(F.col("key").isNull(), "blank").otherwise(
        F.coalesce("status", F.lit("unknown"))
    )
    return with_status.select("line_no", "key", reason.alias("reason")).filter(
        F.col("reason") != "ok"
    )


def batch_requests(entries: DataFrame, batch_size: int) -> DataFrame:
    """Add ``list_position``, ``batch_no`` and ``is_repeat``, which flags keys already seen in an earlier entry."""
    has_key = F.col("key").isNotNull()
    # Join first occurrences on the unique line number rather than the key, so a hot key does not cause skew.
    first_lines = (
        entries.filter(has_key)
        .groupBy("key")
        .agg(F.min("line_no").alias("first_line"))
        .drop("key")
    )
    numbered = with_global_row_number(entries, ["line_no"], "list_position")
    return numbered.join(
        first_lines, F.col("line_no") == F.col("first_line"), "left"
    ).select(
        *numbered.columns,
        F.ceil(F.col("list_position") / batch_size).alias("batch_no"),
        (has_key & F.col("first_line").isNull()).alias("is_repeat"),
    )


def parse_uploaded_entries(
    files: DataFrame, column_name: str, split_chars: int = SPLIT_CHARS
) -> DataFrame:
    """Parse whole CSV files, stored in the ``content`` column, into validated entries.

    Returns ``file_id, file_name, entry_no, key, status, raw_text``. Records after the header are numbered from 1,
    and their value in the first column named ``column_name`` is ``ok``, ``blank`` or ``invalid``. A file without
    that column yields a single entry 0 with status ``no_sku_column`` and the full file text.

    Files longer than ``split_chars`` are parsed in parallel, with identical results. Those that lack the column or
    end inside a quoted field fall back to a single task.
    """
    is_large = (F.length("content") > split_chars).eqNullSafe(True)
    column_index = F.col("column")
    if (large_files := files.filter(is_large)).isEmpty():
        entries = _parse_whole_files(files, column_name)
    else:
        split_entries, parsed_file_ids = _parse_split_files(
            large_files, column_name, split_chars
        )
        remaining_files = files.filter(~is_large).unionByName(
            large_files.join(parsed_file_ids, "file_id", "left_anti")
        )
        entries = _parse_whole_files(remaining_files, column_name).unionByName(
            split_entries
        )
    with_field = entries.withColumn(
        "field",
        F.when(
            column_index >= 0, F.get(split_csv_fields(F.col("raw_text")), column_index)
        ),
    )
    parsed = with_field.withColumn("field", csv_unquote(F.col("field"))).withColumn(
        "key", parse_code(F.col("field"))
    )
    status = (
        F.when(column_index < 0, "no_sku_column")
        .when(F.col("key").isNotNull(), "ok")
        .when(F.trim("field") != "", "invalid")
        .otherwise("blank")
    )
    entry_no = F.when(column_index < 0, 0).otherwise(F.col("place") + 1)
    return parsed.select(
        "file_id",
        "file_name",
        entry_no.alias("entry_no"),
        "key",
        status.alias("status"),
        "raw_text",
    )


def _header_index(column_name: str, header: Column) -> Column:
    """Return the 0-based index of the first header field equal to ``column_name``, or -1 if there is none."""
    return (
        F.coalesce(
            F.array_position(
                F.transform(split_csv_fields(header), csv_unquote), column_name
            ),
            F.lit(0),
        ).cast("int")
        - 1
    )


def _parse_whole_files(files: DataFrame, column_name: str) -> DataFrame:
    """Return ``file_id, file_name, column, place, raw_text`` per data record; ``column`` is the index of ``column_name``."""
    records = F.col("records")
    with_records = files.withColumn("records", split_csv_records(F.col("content")))
    with_index = with_records.withColumn(
        "column", _header_index(column_name, F.get(records, 0))
    )
    raw_texts = F.when(
        F.col("column") >= 0, F.slice(records, 2, F.size(records))
    ).otherwise(F.array("content"))
    entries = with_index.select(
        "file_id",
        "file_name",
        "column",
        F.posexplode(raw_texts).alias("place", "raw_text"),
    )
    # Rebalance so that a large file's entries do not all stay in one partition.
    return entries.hint("rebalance")


def _parse_split_files(
    files: DataFrame, column_name: str, split_chars: int
) -> tuple[DataFrame, DataFrame]:
    """Parse splittable files in parallel. Return the same rows as :func:`_parse_whole_files`, and the parsed file IDs."""
    records = split_into_records(
        files.select(F.col("file_id").alias("file"), "content"), split_chars
    )
    numbered = with_global_row_number(records, POSITION_COLUMNS, "position").select(
        F.col("file").alias("file_id"), "position", "record"
    )
    column_index = _header_index(column_name, F.min_by("record", "position")).alias(
        "column"
    )
    headers = (
        numbered.groupBy("file_id")
        .agg(F.min("position").alias("first"), column_index)
        .filter(F.col("column") >= 0)
    )
    headers = checkpoint(headers.join(files.select("file_id", "file_name"), "file_id"))
    record_index = (F.col("position") - F.col("first") - 1).cast("int")
    data_records = salted_lookup(numbered, headers, "file_id", ["position"]).filter(
        record_index >= 0
    )
    entries = data_records.select(
        "file_id",
        "file_name",
        "column",
        record_index.alias("place"),
        F.col("record").alias("raw_text"),
    )
    return entries, headers.select("file_id")
