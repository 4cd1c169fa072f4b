"""Round-trip and corruption recovery tests for WARC archives. All pages and corrupted bytes are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from demandcast.llm import queries
from demandcast.llm.extraction import extract_main_text
from demandcast.llm.frames import materialize
from demandcast.llm.kernels.http_bodies import decode_body
from demandcast.llm.kernels.warc_records import (
    CorruptRange,
    WarcRecord,
    TolerantWarcReader,
    encode_record,
)
from demandcast.llm.warc import (
    extract_pages,
    list_archives,
    quarantine_gaps,
    resolve_revisits,
    scan_archives,
    filter_valid_records,
    write_archives,
)
from tests.llm.corpus import (
    sort_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(index, level, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{index}>",
        "WARC-Date": "2020-01-01T00:00:00Z",
    }
    return encode_record(
        fields, generate_text(index, 60).encode() if block is None else block, level
    )


def salvage_records_and_gaps(data):
    entries = list(TolerantWarcReader(pa.BufferReader(data), 0, len(data)))
    return [e for e in entries if isinstance(e, WarcRecord)], [
        e for e in entries if isinstance(e, CorruptRange)
    ]


def reference_records(pages):
    first_seen, records = {}, []
    for index, (page_id, html) in enumerate(
        sorted(pages, key=lambda page: (page[0] is None, page[0] or 0))
    ):
        payload = (html or "").encode()
        first_index, first_id = first_seen.setdefault(payload, (index, page_id))
        type_and_ref = (
            ("revisit", first_id)
            if first_index != index and len(payload) >= 100
            else ("response", None)
        )
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return sort_rows(records)


@given(
    st.sampled_from([None, 1]),
    st.lists(st.sampled_from("....fcj"), max_size=12),
    st.randoms(use_true_random=True),
)
@settings(deadline=None, max_examples=400)
def test_skips_only_corrupt_records(level, corruptions, rng):
    chunks = []
    for i, corruption in enumerate(corruptions):
        data = bytearray(record(i, level))
        if corruption == "f":
            data[-rng.randint(20, 100)] ^= 0xFF
        chunks.append(
            {"c": data[: rng.randint(1, len(data) - 10)], "j": rng.randbytes(50)}.get(
                corruption, data
            )
        )
    starts = list(accumulate(map(len, chunks), initial=0))
    records, gaps = salvage_records_and_gaps(b"".join(chunks))
    intact = [i for i, corruption in enumerate(corruptions) if corruption == "."]
    assert [(r.start, r.payload) for r in records] == [
        (starts[i], generate_text(i, 60).encode()) for i in intact
    ]
    bounds = [0, *(offset for i in intact for offset in starts[i : i + 2]), starts[-1]]
    assert [gap[:2] for gap in gaps] == [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


@pytest.mark.parametrize(
    ("broken", "fault"),
    [
        (b"\0" * 3_000_000, "no_record"),
        (b"WARC/1.1\r\nWARC-Ty\x9c: cut short ", "header"),
        (b"WARC/1.1\r\n" * 20_000, "header"),
        (record(1, 1)[:-8] + b"\0" * 8, "gzip"),
        (record(1, None).replace(b"WARC-Date", b"WARC-Gone"), "header"),
        (record(1, None, b"12345").replace(b"Length: 5", b"Length: 9"), "length"),
        (
            record(1, None, b"12345").replace(b"Length: 5", b"Length: 99999999"),
            "truncated",
        ),
        (
            gzip.compress(record(1, None, b"12345").replace(b"\n12345", b"\n12346")),
            "digest",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_check(broken, fault):
    before, after = record(0, 1), record(2, None)
    records, gaps = salvage_records_and_gaps(before + broken + after)
    assert [r.fields["warc-record-id"] for r in records] == [
        "<urn:test:0>",
        "<urn:test:2>",
    ]
    assert gaps == [(len(before), len(before) + len(broken), fault)]


@given(
    st.lists(st.sampled_from("...fcj"), max_size=12), st.randoms(use_true_random=True)
)
@settings(deadline=None, max_examples=300)
def test_recovers_intact_records_from_archive_gzipped_after_corruption(
    corruptions, rng
):
    chunks = []
    for i, corruption in enumerate(corruptions):
        data = bytearray(record(i, None))
        if corruption == "f":
            data[-rng.randint(20, 100)] ^= 0xFF
        junk = rng.randbytes(rng.choice([50, 8185, 20_000]))
        chunks.append(
            {"c": data[: rng.randint(1, len(data) - 10)], "j": junk}.get(
                corruption, data
            )
        )
    member = gzip.compress(b"".join(chunks), rng.choice([0, 6]))
    after = record(99, 1)
    records, gaps = salvage_records_and_gaps(member + after)
    intact = [i for i, corruption in enumerate(corruptions) if corruption == "."]
    assert [r.payload for r in records] == [
        generate_text(i, 60).encode() for i in (*intact, 99)
    ]
    assert [gap[:2] for gap in gaps] == [(0, len(member))] * (
        len(intact) < len(corruptions)
    )


def compress_gzip_members(data, size, level=6):
    return [
        gzip.compress(data[offset : offset + size], level)
        for offset in range(0, len(data), size)
    ]


@pytest.mark.parametrize("size", [3, 64, 700, 9000])
def test_reads_records_spanning_gzip_members(size):
    payloads = [generate_text(i, 5000 if i == 4 else 60).encode() for i in range(20)]
    chunks = [record(i, None, payload) for i, payload in enumerate(payloads)]
    members = [*compress_gzip_members(b"".join(chunks), size), gzip.compress(b"")]
    offsets = list(accumulate(map(len, members), initial=0))
    starts = accumulate(map(len, chunks), initial=0)
    records, gaps = salvage_records_and_gaps(b"".join(members))
    expected = [
        (offsets[start // size], payload) for start, payload in zip(starts, payloads)
    ]
    assert ([(r.start, r.payload) for r in records], gaps) == (expected, [])


@given(st.integers(20, 3000), st.booleans(), st.randoms(use_true_random=True))
@settings(deadline=None, max_examples=200)
def test_corrupt_block_loses_only_overlapping_records(size, after_compression, rng):
    chunks = [record(i, None) for i in range(30)]
    content = bytearray(b"".join(chunks))
    starts = list(accumulate(map(len, chunks), initial=0))
    pos = starts[rng.randint(1, 30)] - 20
    content[pos] ^= 0xFF * (not after_compression)
    members = compress_gzip_members(bytes(content), size)
    if after_compression:
        members[pos // size] = bytes(len(members[pos // size]))
    low, high = (
        (pos // size * size, (pos // size + 1) * size)
        if after_compression
        else (pos, pos + 1)
    )
    lost = [i for i in range(30) if starts[i] < high and starts[i + 1] > low]
    records, [gap] = salvage_records_and_gaps(b"".join(members))
    assert [r.payload for r in records] == [
        generate_text(i, 60).encode() for i in range(30) if i not in lost
    ]
    offsets = list(accumulate(map(len, members), initial=0))
    assert (
        gap.start == offsets[starts[lost[0]] // size]
        and gap.end >= offsets[pos // size + 1]
    )
    assert len({r.start for r in records if gap.start < r.start < gap.end}) <= 1


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("junk", [b"", b"junk"])
def test_truncated_single_member_archive_yields_each_complete_record_once(level, junk):
    content = junk + b"".join(record(i, None) for i in range(50))
    truncated = gzip.compress(content, level)[:-3000]
    complete_count = zlib.decompressobj(31).decompress(truncated).count(b"\r\n\r\nW")
    records, gaps = salvage_records_and_gaps(truncated)
    assert [r.payload for r in records] == [
        generate_text(i, 60).encode() for i in range(complete_count)
    ]
    assert complete_count > 20 and gaps == [(0, len(truncated), "truncated")]


def test_records_after_corruption_in_truncated_member_require_digest():
    no_digest = record(1, None).replace(b"WARC-Block-Digest", b"Note")
    member = gzip.compress(b"junk" + no_digest + record(2, None) + record(3, None))
    for data, ids in ((member, [1, 2, 3]), (member[:-30], [2])):
        assert [r.payload for r in salvage_records_and_gaps(data)[0]] == [
            generate_text(i, 60).encode() for i in ids
        ]


def test_truncated_record_does_not_consume_following_members():
    truncated = gzip.compress(record(0, None)[:-50])
    records, gaps = salvage_records_and_gaps(truncated + record(1, 1))
    assert ([r.start for r in records], gaps) == (
        [len(truncated)],
        [(0, len(truncated), "length")],
    )


def test_accepts_gzip_filenames_but_rejects_overlong_ones():
    member = record(1, 1)
    named_member = (
        member[:3]
        + b"\x0c"
        + member[4:10]
        + b"\x02\x00ab"
        + b"crawl.warc\0"
        + member[10:]
    )
    fake_headers = b"\x1f\x8b\x08\x08" * 100_000 + b"x" * 9000
    records, gaps = salvage_records_and_gaps(fake_headers + named_member)
    assert ([r.start for r in records], gaps) == (
        [len(fake_headers)],
        [(0, len(fake_headers), "gzip")],
    )


def test_split_scan_of_block_compressed_archive_reads_each_record_once(spark, tmp_path):
    parts = (
        b"".join(record(i, None) for i in range(start, start + 10))
        for start in range(0, 40, 10)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(
        b"".join(
            member for part in parts for member in compress_gzip_members(part, 500)
        )
    )
    scan_df = scan_archives(list_archives(spark, str(tmp_path)), split_bytes=900)
    assert collect_sorted(scan_df.select("payload", "fault")) == sorted(
        (generate_text(i, 60).encode(), None) for i in range(40)
    )


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    raw_record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\nWARC-Payload-Digest: sha1:%s\r\n"
        b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n" % digest
    )
    records, gaps = salvage_records_and_gaps(
        gzip.compress(raw_record * 3) + gzip.compress(b"")
    )
    assert ([r[2:] for r in records], gaps) == ([(b"HTTP/1.0 200 OK", b"body")] * 3, [])
    assert salvage_records_and_gaps(raw_record.replace(b"body", b"bode")) == (
        [],
        [(0, len(raw_record), "digest")],
    )


@pytest.mark.parametrize("level", [None, 0, 6])
def test_split_scan_matches_sequential_read(spark, tmp_path, level):
    chunks = [record(i, level) for i in range(40)]
    chunks[5] = record(5, level, b"".join(record(i, level) for i in range(100, 112)))
    chunks[20], chunks[39] = random.Random(1).randbytes(4000), chunks[39][:-30]
    (folder := tmp_path / "a b").mkdir()
    (folder / "crawl.warc").write_bytes(b"".join(chunks))
    (folder / "empty.warc.gz").write_bytes(b"")
    records, gaps = salvage_records_and_gaps(b"".join(chunks))
    scan_df = scan_archives(list_archives(spark, str(folder)), split_bytes=900)
    assert scan_df.select(F.spark_partition_id()).distinct().count() > 1 and (
        len(records),
        len(gaps),
    ) == (38, 2)
    assert collect_sorted(filter_valid_records(scan_df).select("start", "payload")) == [
        (r.start, r.payload) for r in records
    ]
    assert (
        collect_sorted(quarantine_gaps(scan_df, f"{tmp_path}/log").drop("archive"))
        == gaps
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    shared = generate_text("shared", 50)
    tricky = "\r\n\r\n" + record(9, None).decode() + "\x00 Größe 😀"
    htmls = [
        shared,
        shared,
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        tricky,
        generate_text("long", 900_000),
    ]
    rows = [
        (page_id, f"http://example.org/WARC/1.{page_id}", html)
        for page_id, html in enumerate(htmls, 9)
    ]
    rows += [
        rows[0],
        (None, None, shared),
        (9, "http://example.org/a b\r\nWARC-Type: x", "other"),
    ]
    with_conflicting_columns(make_df(spark, rows, PAGES_SCHEMA)).repartition(
        3
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = queries.page_archives(spark, str(tmp_path), str(tmp_path))
    assert collect_sorted(result_df) == reference_records(
        [(page_id, html) for page_id, _, html in rows]
    )

    records = filter_valid_records(
        materialize(scan_archives(list_archives(spark, f"{tmp_path}/archives")))
    )
    payloads = resolve_revisits(records, "payload").select("payload")
    assert collect_sorted(payloads) == sorted(
        ((html or "").encode(),) for *_, html in rows
    )
    written = b"".join(
        gzip.decompress(file.read_bytes())
        for file in tmp_path.glob("archives/*/*.warc.gz")
    )
    assert (
        written.count(shared.encode()) == 1
        and b"/a%20b%0D%0AWARC-Type:%20x\r\n" in written
    )


def test_reports_truncated_response_and_missing_archive(spark, tmp_path):
    pages = make_df(
        spark,
        [(page_id, None, generate_text(page_id % 2, 50)) for page_id in range(4)],
        PAGES_SCHEMA,
    )
    archives = write_archives(pages, f"{tmp_path}/out", level=None, archive_bytes=1)
    for file in tmp_path.glob("out/*/*.warc"):
        if b"Page-ID: 0" in (data := file.read_bytes()):
            file.write_bytes(data[:-9])
        elif b"Page-ID: 3" in data:
            file.rename(file.with_name("unlisted.warc"))
    scan_df = materialize(scan_archives(archives))
    resolved = resolve_revisits(filter_valid_records(scan_df), "payload").select(
        "page_id", "refers_to", "payload"
    )
    assert collect_sorted(resolved) == [
        ("1", None, generate_text(1, 50).encode()),
        ("2", None, None),
    ]
    assert collect_sorted(
        quarantine_gaps(scan_df, f"{tmp_path}/log").select("fault")
    ) == [("no_record",), ("truncated",)]


def test_page_archives_handles_sample_corpus_and_empty_input(
    spark, corpus_dir, tmp_path
):
    expected = reference_records(
        read_table_rows(corpus_dir, "pages", "page_id", "html")
    )
    assert collect_sorted(queries.page_archives(spark, corpus_dir)) == expected
    make_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.page_archives(spark, str(tmp_path)).isEmpty()


def encode_chunked(data, size=7):
    chunks = [data[offset : offset + size] for offset in range(0, len(data), size)]
    return b"".join(
        b"%X;note\r\n%s\r\n" % (len(chunk), chunk) for chunk in (*chunks, b"")
    )


@pytest.mark.parametrize(
    ("fields", "payload", "html", "fault"),
    [
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            encode_chunked(gzip.compress(b"a" * 99)),
            "a" * 99,
            None,
        ),
        (
            "Transfer-Encoding: chunked\r\nContent-Encoding: gzip",
            b"<p>already plain",
            "<p>already plain",
            None,
        ),
        ("Content-Encoding: deflate", zlib.compress(b"wrapped"), "wrapped", None),
        ("Content-Encoding: deflate", zlib.compress(b"bare", wbits=-15), "bare", None),
        (
            "Content-Encoding: br, gzip",
            gzip.compress(pa.compress(b"twice", "brotli", asbytes=True)),
            "twice",
            None,
        ),
        (
            "Content-Encoding: zstd",
            pa.compress(b"a" * 1001, "zstd", asbytes=True),
            None,
            "too_large",
        ),
        ("Content-Encoding: gzip", b"\x1f\x8b broken", None, "coding"),
        ("Content-Encoding: compress", b"old", None, "coding"),
        ("Content-Type: image/png", b"\x89PNG", None, "not_text"),
        (
            "Content-Type: text/html; charset=ISO-8859-1",
            b"<meta charset=utf-8>\x80",
            "<meta charset=utf-8>€",
            None,
        ),
        (
            "Content-Type: text/html; charset=hex",
            b"<meta charset='koi8-r'>\xd1",
            "<meta charset='koi8-r'>я",
            None,
        ),
        (
            "Content-Type: text/html; charset=koi8-r",
            "Größe".encode("utf-16"),
            "Größe",
            None,
        ),
        ("Server: none", "Größe".encode("cp1252"), "Größe", None),
        ("Server: none", "Größe".encode(), "Größe", None),
    ],
    ids=lambda _: "",
)
def test_decode_body_matches_browser_behavior(fields, payload, html, fault):
    body = decode_body(
        f"HTTP/1.1 404 Not Found\r\n{fields}".encode(), payload, max_bytes=1000
    )
    assert (body.status, body.html, body.fault) == (404, html, fault)


@given(
    st.sampled_from(["gzip", "deflate", "br", "zstd", ""]),
    st.sampled_from(["utf-7", "idna", "x"]),
    st.binary(),
)
@settings(deadline=None, max_examples=300)
def test_decode_body_returns_text_or_fault_for_arbitrary_bytes(encoding, charset, data):
    headers = f"\nContent-Type: text/html;charset={charset}\nContent-Encoding: {encoding}\nTransfer-Encoding: chunked"
    body = decode_body(data + headers.encode(), data, max_bytes=1000)
    assert (body.html is None) == bool(body.fault) and pa.scalar(
        body.html, pa.string()
    ).as_py() == body.html


def test_revisits_resolve_by_digest_when_reference_is_dangling_or_missing(
    spark, tmp_path
):
    def make_record(record_id, warc_type, body, refers_to=None):
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": "2020",
            "WARC-Refers-To": refers_to,
        }
        fields["WARC-Payload-Digest"] = (
            body and f"sha1:{hashlib.sha1(body).hexdigest()}"
        )
        return encode_record(fields, body if warc_type == "response" else b"", 1)

    responses = [
        make_record("a", "response", b"one"),
        make_record("b", "response", b"one"),
        make_record("c", "response", b"two"),
    ]
    revisits = {
        "d": (b"one", None),
        "e": (b"two", "gone"),
        "f": (None, "c"),
        "g": (b"six", "gone"),
        "h": (None, None),
    }
    chunks = [
        *responses,
        *(
            make_record(record_id, "revisit", *args)
            for record_id, args in revisits.items()
        ),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(chunks))
    pages = extract_pages(
        filter_valid_records(
            materialize(scan_archives(list_archives(spark, str(tmp_path))))
        )
    )
    expected = zip(
        "abcdefgh", ["one", "one", "two", "one", "two", "two", "lost", "lost"]
    )
    assert collect_sorted(pages.select("page_id", F.coalesce("html", "fault"))) == list(
        expected
    )


def test_extracts_main_text_from_archived_pages(spark, tmp_path):
    article = generate_text("article", 50)
    rows = [
        (1, "http://example.org/1", f"<p>{article}"),
        (2, "http://example.org/2", f"<p>{article}"),
        (3, None, None),
    ]
    records = filter_valid_records(
        materialize(
            scan_archives(
                write_archives(make_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/out")
            )
        )
    )
    pages = extract_pages(
        records.withColumns({"html": F.lit("extra"), "refers_to": F.lit("extra")})
    )
    assert collect_sorted(pages.select("status", "media_type", "fault").distinct()) == [
        (200, "text/html", None)
    ]
    assert collect_sorted(extract_main_text(pages).select("page_id", "text")) == [
        ("1", article),
        ("2", article),
        ("3", ""),
    ]
    assert collect_sorted(
        extract_pages(records.filter("page_id = '2'")).select("html", "fault")
    ) == [(None, "lost")]
    assert extract_pages(records.limit(0)).isEmpty()
