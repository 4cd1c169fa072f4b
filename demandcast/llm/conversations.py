"""Repair the structure of conversations with minimum-cost edits and a deterministic audit trail.

Most conversations are repaired whole, many per batch. Longer ones are split into segments, and each segment is
summarised by its minimum cost between every pair of rule states. The shortest path over these summaries, computed
recursively in the same way, gives each segment's entry and exit state. The result matches an unsegmented repair.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.llm.frames import add_running_totals, materialize
from demandcast.llm.kernels.arrays import (
    group_into_lists,
    positions_to_rows,
    to_struct_array,
)
from demandcast.llm.kernels.strings import WHITE_SPACE, to_binary_array
from demandcast.llm.kernels.trellis import (
    Trellis,
    build_transition_arcs,
    compute_transitions,
    follow,
    rank_paths,
)
from demandcast.llm.kernels.turn_edits import (
    BLANK,
    DUPLICATE,
    SOUND,
    TRUNCATED,
    EditTable,
    RepairRules,
    build_edit_trellis,
)
from demandcast.operators.ordering import with_global_row_number
from demandcast.operators.skew import salted_lookup

MAX_SEGMENT_TURNS = 2048
MAX_SEGMENT_BYTES = 16 << 20
# An optional system turn, then alternating user and assistant turns.
CHAT_RULES = RepairRules()
# Like CHAT_RULES, but the assistant may also call tools, and responds again after the tool turns.
CHAT_WITH_TOOLS_RULES = RepairRules(
    ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2, "t": 4}, {"a": 3, "t": 4})
)

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
_TURN_SORT_COLUMNS = ("turn", "role", "text")
_ANY_COMPLETE_STATE = -1


def repair_conversations(
    turns: DataFrame,
    rules: RepairRules = CHAT_RULES,
    segment_turns: int = MAX_SEGMENT_TURNS,
    segment_bytes: int = MAX_SEGMENT_BYTES,
) -> DataFrame:
    """Repair the conversations in ``turns`` (``conv_id, turn, role, text``) at minimum cost under ``rules``.

    Returns ``conv_id, segment, is_whole``, the :data:`COUNT_COLUMNS`, ``audit`` and the repaired ``messages``
    (``role, text``). A conversation within both limits produces one row with ``is_whole`` set. A longer one produces
    one row per ``segment``; sum the counts and concatenate the audits and messages to get the full result. The limits
    have no other effect on the output.

    A turn has at most one fault, checked in this order: ``blank``, ``duplicate`` of an earlier role and text, or
    ``truncated`` if it does not end in one of ``.!?``. Blank and duplicate turns are always deleted. ``gaps`` counts
    skipped turn numbers, and ``illegal`` counts adjacent turns whose role transition is never allowed. The audit lists
    the edits in order (Delete, Insert an empty turn, Keep, Rerole); ties in cost go to the alphabetically first audit.

    A null role or text is treated as a single space. Null turn numbers sort first, equal turn numbers are ordered by
    role and text, and a repeated row is a duplicate. Rows with a null ``conv_id`` form one conversation. Texts are
    never split or truncated, other columns are ignored, and empty input gives empty output.
    """
    if segment_turns < 2:
        raise ValueError("a segment must hold at least two turns")
    message_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    ]
    keyed_turns = turns.select(
        F.struct("conv_id").alias("key"),
        F.col("turn").cast("bigint").alias("turn"),
        *message_columns,
    )
    max_turns_by_bytes = F.floor(
        F.lit(segment_bytes) / (F.max(F.octet_length("text")) + 1)
    )
    width = F.greatest(
        F.least(max_turns_by_bytes, F.lit(segment_turns)), F.lit(1)
    ).alias("width")
    long_conversations = materialize(
        keyed_turns.groupBy("key")
        .agg(F.count("*").alias("turns"), width)
        .filter(F.col("turns") > F.col("width"))
    )
    if long_conversations.isEmpty():
        return _repair_segments(
            _prepare_short_conversations(keyed_turns), rules, is_whole=True
        )

    with_partition_id = keyed_turns.withColumn("task", F.spark_partition_id())
    with_width = salted_lookup(
        with_partition_id,
        long_conversations.select("key", "width"),
        "key",
        ["task"],
        "left",
    ).drop("task")
    short_turns = _prepare_short_conversations(
        with_width.filter(F.col("width").isNull())
    )
    long_turns = _prepare_long_conversations(
        with_width.filter(F.col("width").isNotNull())
    )
    summaries = _summarise_segments(
        long_turns.drop("text"), partial(_build_turn_trellis, rules=rules)
    )
    with_boundaries = long_turns.join(
        _resolve_boundary_states(summaries, rules, segment_turns), ["key", "segment"]
    )
    return _repair_segments(short_turns, rules, is_whole=True).union(
        _repair_segments(with_boundaries, rules, is_whole=False)
    )


def explode_repaired_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of :func:`repair_conversations` into ``conv_id, turn, role, text`` rows.

    Turns are numbered from 0 without gaps. A conversation with no remaining turns produces no rows. Only
    conversations that were repaired in segments are shuffled.
    """
    keyed_df = materialize(
        repaired.select(
            F.struct("conv_id").alias("key"), "segment", "is_whole", "messages"
        )
    )
    segments = keyed_df.filter(~F.col("is_whole"))
    size = F.size("messages").cast("bigint")
    sizes = segments.select("key", "segment", size.alias("size"))
    block = F.expr(f"segment DIV {MAX_SEGMENT_TURNS}")
    end_offsets = add_running_totals(
        sizes, {"end": F.col("size")}, [F.col("segment")], block, within=["key"]
    ).drop("size")
    with_offsets = (
        keyed_df.filter("is_whole")
        .withColumn("end", size)
        .unionByName(segments.join(end_offsets, ["key", "segment"]))
    )
    turns = with_offsets.select(
        "key",
        (F.col("end") - size).alias("first"),
        F.posexplode("messages").alias("place", "said"),
    )
    return turns.select(
        "key.conv_id",
        (F.col("first") + F.col("place")).alias("turn"),
        "said.role",
        "said.text",
    )


def summarise_repairs(
    repaired: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Aggregate the output of :func:`repair_conversations` to one row per conversation.

    Returns ``conv_id``, the :data:`COUNT_COLUMNS`, ``audit`` and ``repaired_sha256``. The hash covers the repaired
    ``role:text`` lines and is computed incrementally, one segment at a time. Ids in ``conversations`` that have no
    turns get zero counts, an empty audit and the hash of the empty string.
    """
    lines = F.transform(
        "messages",
        lambda message: F.concat(message["role"], F.lit(":"), message["text"]),
    )
    keyed_df = repaired.withColumns(
        {"key": F.struct("conv_id"), "lines": F.array_join(lines, "\n").cast("binary")}
    )
    whole_summaries = keyed_df.filter("is_whole").select(
        "key", *COUNT_COLUMNS, "audit", F.sha2("lines", 256).alias("repaired_sha256")
    )
    segments = _sort_within_groups(
        keyed_df.filter(~F.col("is_whole")).drop("messages"), ["key"], "segment"
    )
    summaries = whole_summaries.union(
        segments.mapInArrow(_merge_segments, whole_summaries.schema.toNullable())
    )
    if conversations is not None:
        defaults = dict.fromkeys(COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": hashlib.sha256().hexdigest(),
        }
        known_keys = (
            conversations.select("conv_id")
            .distinct()
            .select(F.struct("conv_id").alias("key"))
        )
        summaries = known_keys.join(summaries, "key", "full").fillna(defaults)
    return summaries.select("key.conv_id", *COUNT_COLUMNS, "audit", "repaired_sha256")


def _classify_fault(is_duplicate: Column) -> Column:
    last_char = F.right(F.rtrim("text", F.lit(WHITE_SPACE.decode())), F.lit(1))
    truncation_fault = F.when(last_char.isin(*".!?"), SOUND).otherwise(TRUNCATED)
    return (
        F.when(last_char == "", BLANK)
        .when(is_duplicate, DUPLICATE)
        .otherwise(truncation_fault)
    )


def _single_segment_columns() -> dict[str, Column]:
    return {
        "segment": F.lit(0).cast("bigint"),
        "entry": F.lit(0),
        "exit": F.lit(_ANY_COMPLETE_STATE),
    }


def _prepare_short_conversations(turns: DataFrame) -> DataFrame:
    """Add the position (``place``), ``fault`` and previous turn (``before``) to each turn of short conversations."""
    occurrence = F.row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    with_occurrence = turns.repartition("key").withColumn("occurrence", occurrence)
    turn_window = Window.partitionBy("key").orderBy(*_TURN_SORT_COLUMNS, "occurrence")
    derived_columns = {
        "place": F.row_number().over(turn_window),
        "before": F.lag(F.struct("turn", "role")).over(turn_window),
        "fault": _classify_fault(F.col("occurrence") > 1),
        "closes": F.lit(True),
    }
    return with_occurrence.withColumns(derived_columns | _single_segment_columns())


def _prepare_long_conversations(turns: DataFrame) -> DataFrame:
    """Add ``place``, ``fault`` and ``before`` to long conversations and split them into segments of ``width`` turns.

    Every join key includes the unique ``place``, so the joins are not skewed.
    """
    with_row_id = materialize(
        turns.withColumn("serial", F.monotonically_increasing_id())
    )
    numbered = with_global_row_number(
        with_row_id, ["key", *_TURN_SORT_COLUMNS, "serial"], "place"
    )
    distinct_messages = numbered.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    first_occurrences = distinct_messages.select("place", F.lit(True).alias("is_first"))
    previous_turns = numbered.select(
        "key",
        (F.col("place") + 1).alias("place"),
        F.struct("turn", "role").alias("before"),
    )
    last_turns = numbered.groupBy("key").agg(
        F.max("place").alias("place"), F.lit(True).alias("closes")
    )
    joined = numbered.join(first_occurrences, "place", "left").join(
        previous_turns, ["key", "place"], "left"
    )
    derived_columns = {
        "segment": F.expr("place DIV width"),
        "fault": _classify_fault(F.col("is_first").isNull()),
        "closes": F.col("closes").isNotNull(),
    }
    return materialize(
        joined.join(last_turns, ["key", "place"], "left").withColumns(derived_columns)
    )


def _summarise_segments(
    positions: DataFrame, build_trellis: Callable[[pa.RecordBatch], Trellis]
) -> DataFrame:
    """Reduce each segment to a single position (``key, place, cost, label``) of the next level's trellis."""

    def summarise_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        first_rows = batch.filter(batch["opens"])
        cost, label = (
            pa.array(list(matrix))
            for matrix in compute_transitions(build_trellis(batch))
        )
        return pa.record_batch(
            {
                "key": first_rows["key"],
                "place": first_rows["segment"],
                "cost": cost,
                "label": label,
            }
        )

    with_any_exit = positions.withColumn("exit", F.lit(_ANY_COMPLETE_STATE))
    return materialize(
        _map_segments(
            with_any_exit,
            summarise_batch,
            "place bigint, cost array<double>, label array<bigint>",
        )
    )


def _resolve_boundary_states(
    summaries: DataFrame, rules: RepairRules, width: int
) -> DataFrame:
    """Return ``key, segment, entry, exit``: each summarised segment's entry and exit state on the shortest path."""
    build_trellis = partial(_build_summary_trellis, rules=rules)
    if summaries.groupBy("key").count().filter(F.col("count") > width).isEmpty():
        with_boundaries = summaries.withColumns(_single_segment_columns())
    else:
        grouped = summaries.withColumn("segment", F.expr(f"place DIV {width}"))
        with_boundaries = grouped.join(
            _resolve_boundary_states(
                _summarise_segments(grouped, build_trellis), rules, width
            ),
            ["key", "segment"],
        )

    def trace_boundaries(batch: pa.RecordBatch) -> pa.RecordBatch:
        trellis = build_trellis(batch)
        _, arc = follow(
            trellis,
            rank_paths(trellis),
            batch["entry"].filter(batch["opens"]).to_numpy(),
        )
        boundary_states = {
            "entry": trellis.arcs.source[arc],
            "exit": trellis.arcs.target[arc],
        }
        return pa.record_batch(
            {"key": batch["key"], "segment": batch["place"], **boundary_states}
        )

    return materialize(
        _map_segments(
            with_boundaries,
            trace_boundaries,
            "segment bigint, entry bigint, exit bigint",
        )
    )


def _repair_segments(
    positions: DataFrame, rules: RepairRules, is_whole: bool
) -> DataFrame:
    schema = f"segment bigint, {_COUNTS_SCHEMA}, audit string, messages array<struct<role: string, text: string>>"
    repaired = _map_segments(positions, partial(_repair_batch, rules=rules), schema)
    return repaired.select(
        "key.conv_id",
        "segment",
        F.lit(is_whole).alias("is_whole"),
        *COUNT_COLUMNS,
        "audit",
        "messages",
    )


def _sort_within_groups(
    df: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Make each group's rows contiguous and sorted within a partition, flagging its first row with ``opens``."""
    is_group_start = (
        F.row_number().over(Window.partitionBy(*group_columns).orderBy(order_column))
        == 1
    )
    return df.withColumn("opens", is_group_start).sortWithinPartitions(
        *group_columns, order_column
    )


def _map_segments(
    positions: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    value_schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete segments. It must return ``key`` and the columns in ``value_schema``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            if len(starts := _group_offsets(batch)[:-1]):
                if len(complete := pa.concat_batches([*buffered, batch[: starts[-1]]])):
                    yield func(complete)
                buffered, batch = [], batch[starts[-1] :]
            buffered.append(batch)
        if buffered:
            yield func(pa.concat_batches(buffered))

    key_type = positions.schema["key"].dataType.simpleString()
    return _sort_within_groups(positions, ["key", "segment"], "place").mapInArrow(
        map_partition, f"key {key_type}, {value_schema}"
    )


def _group_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return np.append(
        np.flatnonzero(batch["opens"].to_numpy(zero_copy_only=False)), len(batch)
    )


def _role_initials(roles: pa.Array) -> np.ndarray:
    return (
        pc.utf8_slice_codeunits(roles.fill_null(""), 0, 1)
        .to_numpy(zero_copy_only=False)
        .astype("U1")
    )


def _build_turn_trellis(batch: pa.RecordBatch, rules: RepairRules) -> Trellis:
    offsets = _group_offsets(batch)
    is_last_segment, exits = (
        batch[name].to_numpy(zero_copy_only=False)[offsets[1:] - 1]
        for name in ("closes", "exit")
    )
    return build_edit_trellis(
        rules,
        _role_initials(batch["role"]),
        batch["fault"].to_numpy(),
        offsets,
        is_last_segment,
        exits,
    )


def _build_summary_trellis(batch: pa.RecordBatch, rules: RepairRules) -> Trellis:
    offsets = _group_offsets(batch)
    cost, label = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("cost", "label")
    )
    cost = np.insert(cost, offsets[1:], np.inf, axis=0)
    label = np.insert(label, offsets[1:], 1, axis=0)
    exits = rules.exits(batch["exit"].to_numpy()[offsets[:-1]])
    return Trellis(
        build_transition_arcs(len(rules.moves)),
        cost,
        label,
        offsets + np.arange(len(offsets)),
        exits,
    )


def _repair_batch(batch: pa.RecordBatch, rules: RepairRules) -> pa.RecordBatch:
    """Repair a batch of turns and return one row per segment."""
    edits = EditTable.under(rules)
    trellis = _build_turn_trellis(batch, rules)
    first_rows = batch.filter(batch["opens"])
    ranking = rank_paths(trellis)
    entry_states = first_rows["entry"].to_numpy()
    position, arc = follow(trellis, ranking, entry_states)
    audit = to_binary_array(
        edits.codes[arc], np.searchsorted(position, trellis.offsets)
    ).cast(pa.string())

    emits_turn = edits.letter[arc] != "D"
    position = position[emits_turn]
    edit_op = edits.letter[arc[emits_turn]]
    role = edits.role[arc[emits_turn]]
    segment = positions_to_rows(trellis.offsets, position)
    turn_index = pa.array(position - segment, mask=edit_op == "I")
    roles = pc.if_else(
        edit_op == "K", batch["role"].take(turn_index), pa.array(role, pa.string())
    )
    messages = group_into_lists(
        to_struct_array(role=roles, text=batch["text"].take(turn_index).fill_null("")),
        segment,
        len(first_rows),
    )

    counts = _count_faults_by_segment(batch, rules) | {
        "cost": ranking.cost[trellis.offsets[:-1], entry_states].astype(np.int64)
    }
    key_columns = {"key": first_rows["key"], "segment": first_rows["segment"]}
    return pa.record_batch(
        key_columns | counts | {"audit": audit, "messages": messages}
    )


def _count_faults_by_segment(
    batch: pa.RecordBatch, rules: RepairRules
) -> dict[str, np.ndarray]:
    previous_turn, previous_role = batch["before"].flatten()
    legal_pairs = [
        first + second
        for moves in rules.moves
        for first, state in moves.items()
        for second in rules.moves[state]
    ]
    has_previous = previous_role.is_valid().to_numpy(zero_copy_only=False)
    fault = batch["fault"].to_numpy()
    per_turn = {
        "gaps": np.maximum(
            pc.subtract(batch["turn"], previous_turn).fill_null(0).to_numpy() - 1, 0
        ),
        "blank": fault == BLANK,
        "duplicate": fault == DUPLICATE,
        "truncated": fault == TRUNCATED,
        "illegal": has_previous
        & ~np.isin(
            _role_initials(previous_role) + _role_initials(batch["role"]), legal_pairs
        ),
    }
    return {
        name: np.add.reduceat(values, _group_offsets(batch)[:-1], dtype=np.int64)
        for name, values in per_turn.items()
    }


def _merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each conversation's ordered segments into a single summary row."""
    key = None

    def build_summary() -> pa.RecordBatch:
        totals = {
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": hasher.hexdigest(),
        }
        return pa.record_batch(
            {"key": key} | {name: [total] for name, total in totals.items()}
        )

    for segment in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        [record] = segment.to_pylist()
        if record["opens"]:
            if key is not None:
                yield build_summary()
            key, counts, audits, hasher, separator = (
                segment["key"],
                Counter(),
                [],
                hashlib.sha256(),
                b"",
            )
        counts.update({name: record[name] for name in COUNT_COLUMNS})
        audits.append(record["audit"])
        if record["lines"]:
            hasher.update(separator + record["lines"])
            separator = b"\n"
    if key is not None:
        yield build_summary()
