"""Exact corpus token statistics, computed from a histogram of document lengths."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.llm.frames import add_running_totals, materialize, text_bytes
from demandcast.llm.kernels.strings import map_text_blocks
from demandcast.llm.tokenizer import SharedTokenizer

_LENGTHS_PER_BLOCK = 64


def compute_token_lengths(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens`` for each row's full text, including duplicates. Null or empty text has 0 tokens."""
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("bigint")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return map_text_blocks(tokenizer.encoder().lengths, texts)

    return docs.select("doc_id", count_tokens_udf(text_bytes()).alias("n_tokens"))


@dataclass(frozen=True)
class LengthHistogram:
    """Document counts by token length, with suffix sums so that statistics need no rescan of the corpus.

    ``table`` has one row per observed length ``n_tokens``, with the document count (``n_docs``), the document and
    token totals at or above that length (``docs_at_least, tokens_at_least``), the fraction of documents at or
    below it (``quantile``), and the tokens remaining if all documents are truncated to it (``truncated_tokens``).
    An empty corpus has no rows and totals of 0.
    """

    table: DataFrame
    documents: int
    tokens: int

    @classmethod
    def of(
        cls, lengths_df: DataFrame, extra_lengths: Sequence[int] = ()
    ) -> LengthHistogram:
        """Build a histogram from :func:`compute_token_lengths` output. Only partial counts per length are shuffled.

        Unless the corpus is empty, each length in ``extra_lengths`` gets a row even if no document has that length.
        """
        length, count = F.col("n_tokens"), F.col("n_docs")
        counts_df = materialize(
            lengths_df.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
        )
        total_docs, total_tokens = (
            total or 0
            for total in counts_df.agg(F.sum(count), F.sum(count * length)).first()
        )
        if total_docs and extra_lengths:
            zero_counts_df = counts_df.sparkSession.range(1).select(
                F.explode(F.lit(list(extra_lengths))), F.lit(0)
            )
            counts_df = (
                counts_df.union(zero_counts_df)
                .groupBy("n_tokens")
                .agg(F.sum(count).alias("n_docs"))
            )
        suffix_sum_exprs = {"docs_at_least": count, "tokens_at_least": count * length}
        cumulative_df = add_running_totals(
            counts_df,
            suffix_sum_exprs,
            [-length],
            F.floor(-length / _LENGTHS_PER_BLOCK),
        )
        derived_columns = {
            "quantile": (total_docs - F.col("docs_at_least") + count)
            / max(total_docs, 1),
            "truncated_tokens": total_tokens
            - F.col("tokens_at_least")
            + length * F.col("docs_at_least"),
        }
        return cls(cumulative_df.withColumns(derived_columns), total_docs, total_tokens)

    def quantiles(self, probabilities: Sequence[float]) -> dict[float, int | None]:
        """Map each probability to the smallest length with at least that fraction of documents at or below it."""
        if not all(0 <= probability <= 1 for probability in probabilities):
            raise ValueError("probabilities lie between 0 and 1")
        cumulative_docs = self.documents - F.col("docs_at_least") + F.col("n_docs")
        ranks = [
            math.ceil(Fraction(str(probability)) * self.documents)
            for probability in probabilities
        ]
        lengths = F.array(
            *(
                F.min(F.when(cumulative_docs >= max(rank, 1), F.col("n_tokens")))
                for rank in ranks
            )
        )
        return dict(zip(probabilities, self.table.agg(lengths).first()[0]))

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Return truncation statistics per distinct limit: ``context_limit, docs_cut, tokens_cut, truncated_tokens``."""
        if any(limit < 0 for limit in limits):
            raise ValueError("a context limit cannot be negative")
        limit_col = F.explode(F.lit(sorted(set(limits))).cast("array<bigint>")).alias(
            "context_limit"
        )
        over_limit_df = self.table.select("*", limit_col).filter(
            F.col("n_tokens") > F.col("context_limit")
        )
        totals_df = over_limit_df.groupBy("context_limit").agg(
            F.max("docs_at_least").alias("docs_cut"),
            F.max("tokens_at_least").alias("their_tokens"),
        )
        stats_df = (
            self.table.sparkSession.range(1)
            .select(limit_col)
            .join(totals_df, "context_limit", "left")
            .fillna(0)
        )
        tokens_cut = F.col("their_tokens") - F.col("context_limit") * F.col("docs_cut")
        return stats_df.withColumns(
            {"tokens_cut": tokens_cut, "truncated_tokens": self.tokens - tokens_cut}
        ).drop("their_tokens")
