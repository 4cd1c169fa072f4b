"""Main text extraction for web pages, using per-host wrapper induction."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import materialize, add_duplicate_salt
from demandcast.llm.kernels.dom import Page, parse_page
from demandcast.llm.kernels.wrapper import locate_articles
from demandcast.operators.skew import salted_lookup

PAGES_PER_COHORT = 32
MAX_BUFFERED_BYTES = 1 << 20

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(
    pages: DataFrame,
    pages_per_cohort: int = PAGES_PER_COHORT,
    max_buffered_bytes: int = MAX_BUFFERED_BYTES,
) -> DataFrame:
    """Extract the article from each row of ``pages`` (``page_id, url, html``) as ``page_id, url, blocks, text``.

    Each host's pages are hash-partitioned into cohorts of about ``pages_per_cohort``, so a large host is spread over
    many tasks and every page contributes to wrapper induction. A cohort's full DOM trees are aligned into slots. Text
    that is constant within its slot, or alternates between a few values, is treated as template. Slots of links are
    treated as navigation, and HTML landmark slots as boilerplate unless they contain the article. The article is the
    region that holds most of the remaining text. Classes and ids only guide the alignment, so varying prose inside an
    ``article`` element is kept regardless of its class or id.

    For pages larger than ``max_buffered_bytes``, a task buffers only text hashes and parses the page in a second pass
    once the wrapper is known. Neither this nor a page's nesting depth affects the result.

    ``blocks`` holds the article's paragraphs, with character references decoded and whitespace collapsed, and ``text``
    joins them with spaces. Null, empty and textless pages yield empty text. A page that is the only one on its host,
    or is grouped only with duplicates of itself, is extracted from its markup alone. Pages without a host are treated
    as one site. Every input row, including duplicates, yields an output row, and empty input yields empty output. A
    page truncated inside a tag or comment keeps the preceding text.
    """
    if pages_per_cohort < 2:
        raise ValueError("a cohort needs at least two pages")
    host = F.lower(
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1)
    ).alias("host")
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html")
    keyed_df = pages.select(F.struct("page_id", "url").alias("page"), host, html)
    cohort_counts_df = materialize(
        keyed_df.groupBy("host").agg(
            F.ceil(F.count("*") / pages_per_cohort).alias("cohorts")
        )
    )
    cohort = F.xxhash64(
        "host", F.pmod(F.xxhash64("page", "serial"), F.col("cohorts"))
    ).alias("cohort")
    joined_df = salted_lookup(
        add_duplicate_salt(keyed_df, F.col("page")),
        cohort_counts_df,
        "host",
        spread_by=["page", "serial"],
    )
    is_large = F.octet_length("html") > max_buffered_bytes
    is_second_pass = F.explode(
        F.when(is_large, F.lit([False, True])).otherwise(F.lit([False]))
    ).alias("again")
    partitioned_df = (
        joined_df.select("page", "html", cohort)
        .repartition("cohort")
        .select("*", is_large.alias("is_large"), is_second_pass)
    )
    partitioned_df = partitioned_df.sortWithinPartitions(
        "cohort", "again", "page", "html"
    )
    page_type = keyed_df.schema["page"].dataType.simpleString()
    articles_df = partitioned_df.mapInArrow(
        _extract_cohorts, f"page {page_type}, blocks array<string>"
    )
    return articles_df.select(
        "page.*", "blocks", F.array_join("blocks", " ").alias("text")
    )


def _extract_cohorts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    control_cols = ("cohort", "again", "is_large")
    pending_masks = []
    rows = (
        row
        for b in batches
        for row in zip(
            *(b[col].to_pylist() for col in control_cols), b["page"], b["html"]
        )
    )
    for (_, is_second_pass), group in groupby(rows, key=lambda row: row[:2]):
        parsed = (
            (key, parse_page(html.as_py().decode(errors="replace")), is_large)
            for *_, is_large, key, html in group
        )
        if is_second_pass:
            for (key, page, _), mask in zip(parsed, pending_masks, strict=True):
                yield _build_article_batch([(key, page, mask)])
            continue
        buffered = [
            (key, page._replace(texts=None) if is_large else page)
            for key, page, is_large in parsed
        ]
        articles = [
            (*keyed_page, mask)
            for keyed_page, mask in zip(
                buffered, locate_articles([page for _, page in buffered])
            )
        ]
        pending_masks = [mask for _, page, mask in articles if page.texts is None]
        if len(pending_masks) < len(articles):
            yield _build_article_batch(
                [
                    (key, page, mask)
                    for key, page, mask in articles
                    if page.texts is not None
                ]
            )


def _build_article_batch(
    articles: list[tuple[pa.Scalar, Page, list[bool]]],
) -> pa.RecordBatch:
    blocks = pa.array(
        [list(compress(page.texts, mask)) for _, page, mask in articles],
        pa.list_(pa.string()),
    )
    return pa.record_batch(
        {"page": pa.array([key for key, *_ in articles]), "blocks": blocks}
    )
