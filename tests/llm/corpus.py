"""Synthetic documents and helpers for reading the sample tables without Spark."""

from __future__ import annotations

import random
from functools import reduce

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
CONFLICTING_COLUMN_NAMES = (
    "row key found spans start end data shard slot rate mean parts part copy draw size weight place order "
    "fingerprint component_id n_tokens n_words n_hit contaminated score lang_pred label host cohort id vector _block"
).split()


def generate_text(seed, num_words: int) -> str:
    """Generate synthetic text. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "the and ing ion wh ea ou st ly sh er on".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\n", "en", None),
    (4, "12 + 34 = 46!", "en", "b"),
    (5, generate_text(5, 150), "en", "a"),
    (5, generate_text(5, 150), "en", "a"),
    (6, generate_text(6, 150), "en", "b"),
    (6, generate_text("same id", 150), "en", "b"),
    (None, generate_text("no id", 150), None, None),
    (None, generate_text(6, 150), "en", "b"),
    (-7, "One", "en", "b"),
    (2**62, generate_text("long", 150_000), "en", "a"),
    (8, "Größe für Übung naïve 世界 \x00 😀 ÄÖÜ schön " * 30, "de", "c"),
]


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, texts, partitions: int = 3):
    """Build a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return make_df(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).repartition(partitions)


def read_table_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{table_name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def spark_xxhash64(*values: bytes) -> int:
    """Compute Spark's ``xxhash64``, unsigned, over little-endian or UTF-8 encoded values. Each hash seeds the next."""
    return reduce(lambda seed, value: xxhash.xxh64_intdigest(value, seed), values, 42)


def sort_rows(rows) -> list[tuple]:
    """Sort rows in the same order as :func:`tests.support.collect_sorted`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
