"""Mix sources to target weights using Poisson sampling with replacement."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.functions.arrays import explode_range
from demandcast.llm.frames import (
    document_key,
    materialize,
    add_duplicate_salt,
    deterministic_uniform,
)
from demandcast.operators.skew import salted_lookup

# Higher rates are split into equal parts and sampled separately; the sum is still Poisson distributed.
_MAX_PART_RATE = 16
# At that rate, the probability of a larger count is below the 2**-53 resolution of a uniform draw.
_MAX_PART_COUNT = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``source, size, weight, rate``, where ``rate`` is the sampling rate that gives a source its target weight.

    ``weights`` sets the target shares and need not be normalized. Omitted sources get zero weight, and the share of
    a source with no documents is redistributed. By default a source's weight is ``size ** (1 / temperature)``, which
    upsamples small sources. The mixture is ``epochs`` times the size of the corpus.

    ``size`` is the size of a document, by default its UTF-8 byte length plus one; null or negative sizes count as 0.
    A null source is treated as its own group. Empty input gives empty output.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
    ):
        raise ValueError(
            "the temperature must be positive, and weights and epochs finite and not negative"
        )
    size = (
        F.coalesce(F.octet_length("text"), F.lit(0)) + 1
        if size is None
        else F.greatest(size, F.lit(0))
    )
    raw_weight = F.pow("size", 1 / temperature)
    if weights is not None:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        raw_weight = F.coalesce(*weight_cases, F.lit(0.0))
    sizes = docs.groupBy("source").agg(F.sum(size).cast("double").alias("size"))
    sources = materialize(
        sizes.withColumn("wish", F.when(F.col("size") > 0, raw_weight).otherwise(0.0))
    )
    total_size, total_raw_weight = sources.agg(F.sum("size"), F.sum("wish")).first()
    weight = F.col("wish") / (total_raw_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(weight * epochs * (total_size or 0.0), F.col("size")), F.lit(0.0)
    )
    return sources.select("source", "size", weight.alias("weight"), rate.alias("rate"))


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``. Supports means up to 16."""

    def make_state(mass: Column, remaining: Column, count: Column) -> Column:
        return F.struct(
            mass.alias("mass"), (remaining - mass).alias("rest"), count.alias("count")
        )

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(acc["mass"] * mean / count, acc["rest"], count)
        return F.when(acc["rest"] >= 0, next_state).otherwise(acc)

    counts = F.sequence(F.lit(1), F.lit(_MAX_PART_COUNT))
    return F.aggregate(counts, make_state(F.exp(-mean), probability, F.lit(0)), step)[
        "count"
    ]


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, key_column: str | None = None
) -> DataFrame:
    """Replicate each row a Poisson-distributed number of times, with its source's rate as the mean, and shuffle.

    ``rates`` has one ``rate`` per ``source``, as returned by :func:`compute_sampling_rates`; other sources are
    dropped. Counts and order are derived from hashes of ``seed``, ``doc_id`` and ``text``, so they are stable across
    repartitioning and task retries. The result is globally sorted by that hash and has the columns of ``docs``. If
    ``key_column`` is given, the hash is written to it, replacing any existing column of that name.

    Null ids, texts and sources are treated as ordinary values. Rows with the same id are sampled independently, even
    exact duplicates, so the output can be mixed again. Empty input gives empty output.
    """
    source = F.struct("source").alias("source")
    rows = docs.select(
        F.struct("*").alias("row"),
        source,
        F.xxhash64(F.lit(seed), document_key()).alias("draw"),
    )
    rows = add_duplicate_salt(rows, F.col("row.doc_id")).withColumn(
        "draw", F.xxhash64("draw", "serial")
    )
    num_parts = F.ceil(F.col("rate") / _MAX_PART_RATE)
    part_rates = rates.filter(F.col("rate") > 0).select(
        source, num_parts.alias("parts"), (F.col("rate") / num_parts).alias("mean")
    )
    rows = salted_lookup(rows, part_rates, "source", spread_by=["draw"]).withColumn(
        "part", explode_range(F.col("parts"))
    )
    if not part_rates.filter(F.col("parts") > 1).isEmpty():
        # Avoid skew: a tiny, heavily weighted source would otherwise be replicated by the single task that reads it.
        rows = rows.repartition(
            docs.sparkSession.sparkContext.defaultParallelism * 4, "draw", "part"
        )

    num_copies = poisson_quantile(deterministic_uniform("draw", "part"), F.col("mean"))
    replicated = rows.select(
        "row",
        "draw",
        "part",
        F.posexplode(F.array_repeat(F.lit(True), num_copies)).alias("copy", "drawn"),
    )
    shuffled = replicated.select(
        "row", F.xxhash64("draw", "part", "copy").alias("key")
    ).orderBy("key")
    row = (
        F.col("row").withField(f"`{key_column}`", F.col("key"))
        if key_column
        else F.col("row")
    )
    return shuffled.select(row.alias("row")).select("row.*")
