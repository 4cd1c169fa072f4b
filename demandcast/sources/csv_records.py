"""Split CSV files into records in parallel, even when quoted values contain line breaks.

A task that starts in the middle of a file cannot know whether it starts inside quotes. However, a line can only
preserve the quote state, toggle it or reset it to a constant, and the same is true of any sequence of lines. Each
split therefore computes its end state for both start states, and a prefix scan over one row per split resolves the
actual start state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from demandcast.sources.workspace import checkpoint

POSITION_COLUMNS = ["file", "split", "line"]

# Match complete fields followed by an unclosed quoted field. A quote in an unquoted field, as in 5" nails, is literal.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PATTERN}\z'
)


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    multiline: bool = True,
    line_end: str | None = "\n",
) -> DataFrame:
    """Read the raw text of each CSV ``record``, including headers, with :data:`POSITION_COLUMNS` for ordering.

    Empty lines between records are skipped, and a file that ends inside quotes fails the job. With ``line_end=None``,
    bare carriage returns also end lines, but every line break inside a value is normalized to a line feed. Set
    ``multiline=False`` to avoid a shuffle when values are known to contain no line breaks.
    """
    position_cols = [
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    ]
    lines = (
        spark.read.text(paths, lineSep=line_end)
        .select(*position_cols, "value")
        .toDF(*POSITION_COLUMNS, "record")
    )
    if not multiline:
        return _strip_line_endings(lines)
    quote_check = F.assert_true(
        ~F.col("ends_open"), F.concat("file", F.lit(" ends inside a quoted value"))
    )
    return _strip_line_endings(
        checkpoint(
            _merge_multiline_records(
                _with_record_numbers(lines).filter(quote_check.isNull())
            )
        )
    )


def split_into_records(files: DataFrame, split_chars: int) -> DataFrame:
    """Split ``file, content`` rows into records like :func:`read_records`, dropping files that end inside quotes.

    The task holding a file only cuts it at line boundaries into splits of about ``split_chars`` characters. The
    splits are then repartitioned and parsed in parallel.
    """
    # Append a carriage return so that the last line is terminated like the others.
    content = F.concat(F.regexp_replace("content", r"\A\uFEFF", ""), F.lit("\r"))
    chunks = F.regexp_extract_all(
        content, F.lit(rf"(?s)(.{{0,{split_chars}}}+[^\n]*+)\n?"), 1
    )
    splits = files.select(
        "file", F.posexplode(chunks).alias("split", "text")
    ).repartition("file", "split")
    lines = splits.select(
        "file", "split", F.posexplode(F.split("text", "\n")).alias("line", "record")
    )
    return _strip_line_endings(
        checkpoint(
            _merge_multiline_records(
                _with_record_numbers(lines).filter(~F.col("ends_open"))
            )
        )
    )


def _strip_line_endings(records: DataFrame) -> DataFrame:
    return records.withColumn("record", F.regexp_replace("record", r"\r\z", "")).filter(
        F.col("record") != ""
    )


def _with_record_numbers(lines: DataFrame) -> DataFrame:
    """Add ``record_no`` (per file), ``is_whole`` (single-line record) and ``ends_open`` (file ends inside quotes)."""
    line = F.col("record")
    open_from_outside = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    open_from_inside = ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    split_window = Window.partitionBy("file", "split").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("split")
    # ``open`` and ``ended`` are indexed by the split's start state: 0 for outside quotes, 1 for inside.
    scanned = _prefix_scan_quote_state(
        lines.withColumn("open", F.array(open_from_outside, open_from_inside)),
        split_window,
    )
    record_counts = F.array(
        *(F.count_if(~F.col("open")[state]).over(split_window) for state in (0, 1))
    )
    was_open = F.coalesce(F.lag("open").over(split_window), F.lit([False, True]))
    scanned = scanned.withColumns({"ended": record_counts, "was_open": was_open})

    splits = scanned.groupBy("file", "split").agg(
        *(F.max_by(name, "line").alias(name) for name in ("open", "ended"))
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    state_cols = {
        "entry": F.lag(F.col("open")[0]).over(file_window),
        "ends_open": F.last(F.col("open")[0]).over(full_window),
    }
    split_states = _prefix_scan_quote_state(splits, file_window).withColumns(state_cols)
    record_offset = (
        F.sum(_select_by_entry_state("ended")).over(file_window)
        - _select_by_entry_state("ended")
    ).alias("earlier")
    resolved = scanned.join(
        split_states.select("file", "split", "entry", "ends_open", record_offset),
        ["file", "split"],
    )
    record_no = (
        F.col("earlier")
        + _select_by_entry_state("ended")
        + _select_by_entry_state("open").cast("int")
    )
    return resolved.withColumns(
        {
            "record_no": record_no,
            "is_whole": ~_select_by_entry_state("was_open")
            & ~_select_by_entry_state("open"),
        }
    )


def _prefix_scan_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each row's quote state transition in ``open`` with the cumulative transition over ``window``."""
    from_outside = F.col("open")[0]
    from_inside = F.col("open")[1]
    with_parity = transitions.withColumn(
        "flipped", F.count_if(from_outside & ~from_inside).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != F.col("flipped")),
        ignorenulls=True,
    ).over(window)
    states = (
        F.coalesce(last_reset, F.lit(start_state)) != F.col("flipped")
        for start_state in (False, True)
    )
    return with_parity.withColumn("open", F.array(*states)).drop("flipped")


def _select_by_entry_state(column_name: str) -> Column:
    return F.when(F.col("entry"), F.col(column_name)[1]).otherwise(
        F.col(column_name)[0]
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into one row per record, positioned at its first line. Only multiline records are shuffled."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("split", "line", "record"))
    ).alias("pieces")
    grouped = (
        lines.filter(~F.col("is_whole")).groupBy("file", "record_no").agg(sorted_lines)
    )
    merged = grouped.selectExpr(
        "file", "pieces[0].split", "pieces[0].line", r"array_join(pieces.record, '\n')"
    )
    return lines.filter("is_whole").select(*POSITION_COLUMNS, "record").union(merged)
