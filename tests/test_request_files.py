"""Tests for reading CSV request lists. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from pyspark.errors import PySparkException

from demandcast import Level, SchemaError
from demandcast.operators.requests import parse_uploaded_entries
from demandcast.plans import inputs
from demandcast.sources.csv_records import read_records, split_into_records
from demandcast.sources.report_files import read_requests, write_backlog
from tests.support import make_df, collect_sorted

FILES_SCHEMA = "file_id bigint, file_name string, content string"


def reference_entries(file_id, content):
    """Return the expected entries for a file, parsed with Python's csv module."""
    records = [
        record
        for record in csv.reader(
            io.StringIO((content or "").removeprefix("﻿"), newline="")
        )
        if record
    ]
    if not records or "SKU" not in records[0]:
        return [(file_id, 0, None, "no_sku_column")]
    sku_index = records[0].index("SKU")
    fields = [
        "".join(record[sku_index : sku_index + 1]).strip(" ") for record in records[1:]
    ]
    return [
        (file_id, entry_no, *reference_key_and_status(field))
        for entry_no, field in enumerate(fields, 1)
    ]


def reference_key_and_status(field):
    if re.fullmatch("[0-9]{1,18}", field):
        return int(field), "ok"
    return None, "invalid" if field else "blank"


def random_csv_content(rng):
    def format_field(field):
        needs_quotes = re.search('[",\r\n]', field)
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else field
        )

    def random_line(choices):
        return ",".join(map(format_field, rng.choices(choices, k=rng.randint(0, 4))))

    numbers = [
        "12",
        " 007 ",
        "",
        " ",
        "1" * 18,
        "1" * 19,
        "-3",
        "4.0",
        "٣",
        "5\n",
        "\t6",
    ]
    notes = ["a,b", 'say "7"', '"', "x\\", "\r\n\r\n"]
    header = random_line(["SKU", "SKU", "sku", " SKU", "Note", "SKU,", ""])
    lines = [header, *(random_line(numbers + notes) for _ in range(rng.randint(0, 6)))]
    line_ending = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "﻿"])
        + rng.choice(["", line_ending])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )


def collect_entries(spark, contents):
    files_df = make_df(
        spark,
        [(file_id, "list.csv", content) for file_id, content in enumerate(contents)],
        FILES_SCHEMA,
    )
    return collect_sorted(
        parse_uploaded_entries(files_df, "SKU").select(
            "file_id", "entry_no", "key", "status"
        )
    )


def test_parsed_uploads_match_python_csv_reader(tables):
    files = tables.sql(
        "SELECT file_id, content FROM request_files ORDER BY file_id"
    ).to_pylist()
    actual = tables.result(inputs.request_file_ingest).sort_by(
        [("file_id", "ascending"), ("entry_no", "ascending")]
    )
    expected = [entry for file in files for entry in reference_entries(**file)]
    assert [tuple(row.values()) for row in actual.to_pylist()] == expected


def test_parsed_random_files_match_python_csv_reader(spark):
    rng = random.Random(5)
    contents = [
        None,
        "",
        "﻿",
        "\n\n",
        "SKU",
        'SKU\n""',
        "﻿﻿SKU\n1",
        *(random_csv_content(rng) for _ in range(1500)),
    ]
    assert collect_entries(spark, contents) == [
        entry for file in enumerate(contents) for entry in reference_entries(*file)
    ]


def test_long_fields_and_records_are_not_truncated(spark):
    content = 'Note,SKU\n"' + 'a""\n,' * 200_000 + '",1\nb,2' + ",x" * 200_000 + "\nc,3"
    assert collect_entries(spark, [content]) == [
        (0, entry_no, entry_no, "ok") for entry_no in (1, 2, 3)
    ]


@pytest.mark.parametrize("split_chars", [1, 25])
def test_split_size_does_not_change_entries_even_for_malformed_files(
    spark, split_chars
):
    rng = random.Random(8)
    fuzzed_contents = (
        "SKU" + "".join(rng.choices(',""\r\n\n1é', k=rng.randrange(40)))
        for _ in range(500)
    )
    contents = [
        None,
        "",
        "\n" * 40,
        "SKU\n1\r",
        *fuzzed_contents,
        *(random_csv_content(rng) for _ in range(500)),
    ]
    files_df = make_df(
        spark,
        [(file_id, "list.csv", content) for file_id, content in enumerate(contents)],
        FILES_SCHEMA,
    )
    assert collect_sorted(
        parse_uploaded_entries(files_df, "SKU", split_chars)
    ) == collect_sorted(parse_uploaded_entries(files_df, "SKU"))


def test_large_upload_is_parsed_in_multiple_splits(spark):
    content = "Note,SKU\r\n" + "".join(
        f'"a\n{sku},""b""\r\n",{sku}\r\n' for sku in range(5000)
    )
    files_df = make_df(spark, [(7, None, content)], FILES_SCHEMA)
    entries_df = parse_uploaded_entries(files_df, "SKU", split_chars=2000).select(
        "file_id", "entry_no", "key", "status"
    )
    assert collect_sorted(entries_df) == reference_entries(7, content)
    split_counts_df = (
        split_into_records(files_df.withColumnRenamed("file_id", "file"), 2000)
        .groupBy("split")
        .count()
    )
    assert max(count for _, count in collect_sorted(split_counts_df)) < 120


def test_ingest_writes_accepted_entries_and_quarantines_the_rest(awkward, tmp_path):
    inputs.request_file_ingest(awkward.spark, awkward.folder, output_dir=str(tmp_path))
    read_parquet = awkward.spark.read.parquet
    assert collect_sorted(read_parquet(f"{tmp_path}/accepted_requests")) == [
        (1, 1, 1, "list.csv", 1),
        (2, 2, 3, None, 1),
    ]
    assert collect_sorted(
        read_parquet(f"{tmp_path}/quarantined_requests").drop("file_name")
    ) == [
        (1, 2, "blank", "c,"),
        (1, 3, "invalid", "d,x"),
        (2, 0, "no_sku_column", None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_read_requests_preserves_row_order(spark, tmp_path, set_conf, multiline):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    skus = random.Random(1).choices(range(500), k=3000)
    (tmp_path / "list.csv").write_text(
        "﻿SKU,Note\r\nn/a,x\r\n" + "".join(f' {sku},"a ""b"""\r\n' for sku in skus)
    )
    entries_df = read_requests(spark, str(tmp_path / "list.csv"), multiline=multiline)
    assert collect_sorted(entries_df) == list(enumerate([None, *skus], 1))


def test_backlog_preserves_order_across_part_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skus = random.Random(2).choices([None, *range(20)], k=400)
    entries_df = make_df(
        spark,
        [(7 * index, sku) for index, sku in enumerate(skus)][::-1],
        "line_no bigint, key bigint",
    )
    write_backlog(entries_df, str(tmp_path / "backlog"))
    assert len(list((tmp_path / "backlog").glob("part-*"))) > 1
    assert collect_sorted(read_requests(spark, str(tmp_path / "backlog"))) == list(
        enumerate(skus, 1)
    )


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    ("header", "sku"), [("SKU,sku", 1), ("SKU,SKU", 1), ("sku,SKU", 2), (",SKU", 2)]
)
def test_uses_first_exact_header_match(spark, tmp_path, header, sku, multiline):
    (tmp_path / "list.csv").write_text(f"{header}\n1,2\n")
    assert collect_sorted(
        read_requests(spark, str(tmp_path / "list.csv"), multiline=multiline)
    ) == [(1, sku)]


@pytest.mark.parametrize("content", ["Item\n1\n", ""])
def test_missing_sku_column_raises_schema_error(spark, tmp_path, content):
    (tmp_path / "list.csv").write_text(content)
    with pytest.raises(SchemaError, match="SKU"):
        read_requests(spark, str(tmp_path / "list.csv"))


def test_parses_quoted_line_breaks_across_splits(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", "1500")
    rng = random.Random(3)
    notes = [
        "a",
        '5" nails',
        '"x\n7,y\n"',
        '"\n\n"',
        '"say ""\r\n8"",\n"',
        '","',
        '""',
        '"' + "9,z\n" * 900 + '"',
    ]
    codes = ["12", '"3\r\n4"', '"5\n"', '"a,""b"', "", "é"]
    lines = [
        f"{rng.choice(notes[:-1])},{rng.choice(codes)},{rng.choice(notes[:-1])}"
        for _ in range(1200)
    ]
    lines[300:302] = [f"{notes[-1]},1", ""]
    content = '"A\nnote",Code,More\r\n' + "".join(
        line + rng.choice(["\n", "\r\n"]) for line in lines
    )
    (path := tmp_path / "list.csv").write_bytes(content.encode())
    expected = [
        record[1] or None
        for record in csv.reader(io.StringIO(content, newline=""))
        if record
    ][1:]
    assert collect_sorted(
        read_requests(spark, str(path), Level.of_columns("Code", "Name"))
    ) == list(enumerate(expected, 1))
    assert read_records(spark, str(path)).select("split").distinct().count() > 10


def test_header_and_line_endings_are_detected_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"\nSKU,Note\n1,x\n")
    (tmp_path / "b.csv").write_bytes(b'Note,SKU\r"x\ry",2\rz,3')
    assert collect_sorted(read_requests(spark, str(tmp_path))) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_unclosed_quote_raises_instead_of_dropping_entries(spark, tmp_path):
    (tmp_path / "list.csv").write_text('SKU,Note\n1,"x\n2,y\n')
    with pytest.raises(PySparkException, match="list.csv ends inside a quoted value"):
        read_requests(spark, str(tmp_path))


def test_string_codes_round_trip_through_backlog(spark, tmp_path):
    level = Level.of_columns("Code", "Name")
    codes = list(enumerate(["a,b", 'c|"d"', None, " e\n,f "], 1))
    write_backlog(
        make_df(spark, codes, "line_no bigint, key string"),
        f"{tmp_path}/backlog",
        level,
    )
    assert collect_sorted(read_requests(spark, f"{tmp_path}/backlog", level)) == codes
