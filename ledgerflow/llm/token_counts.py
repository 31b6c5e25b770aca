"""Token totals of a corpus for every context limit, from one exact histogram."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import ForcedBoundaryBpe
from ledgerflow.llm.components import stored
from ledgerflow.session import new_run_dir

#: Lengths that are summed together first, so that no step orders all of them at once.
LENGTHS = 1024


def token_count(text: Column, spec: str) -> Column:
    """How many tokens a whole text has; null counts as empty."""
    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ForcedBoundaryBpe(spec)
        for batch in batches:
            yield pa.array([len(ids) for ids in coder.encode_all(text.as_py() or "" for text in batch)], pa.int64())

    return count(text)


def context_limits(docs: DataFrame, spec: str, text: str = "text") -> DataFrame:
    """One row per length that occurs, read as a context limit.

    * ``context_limit``, ``documents`` of exactly that length
    * ``documents_within`` and ``tokens_within``: documents no longer than it
    * ``share_within``: the quantile at which this length stands
    * ``documents_cut``: longer ones
    * ``tokens_truncated``: the corpus' tokens if each document is cut there
    * ``tokens_total``: without cutting

    Every row counts, repeated ones too; null and empty texts have length 0.
    Documents meet only as counts per length.  Use :func:`at_limits` for limits
    between two lengths.
    """
    # Both the spans and the lengths are taken from the histogram; stored, it is counted once.
    counted = stored(docs.select(token_count(F.col(text), spec).alias("context_limit"))
                     .groupBy("context_limit").agg(F.count("*").alias("documents")),
                     new_run_dir(docs.sparkSession, "lengths"))
    histogram = (counted
                 .withColumn("span", F.floor(F.col("context_limit") / LENGTHS))
                 .withColumn("tokens", F.col("context_limit") * F.col("documents")))
    spans = histogram.groupBy("span").agg(F.sum("documents").alias("span_documents"), F.sum("tokens").alias("span_tokens"))
    earlier = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("span").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    spans = spans.select("span", *(F.coalesce(F.sum(f"span_{what}").over(earlier), F.lit(0)).alias(f"{what}_before")
                                   for what in ("documents", "tokens")),
                         *(F.sum(f"span_{what}").over(later).alias(f"{what}_from") for what in ("documents", "tokens")))
    inside = Window.partitionBy("span").orderBy("context_limit")
    table = (histogram.join(spans, "span")
             .withColumn("documents_within", F.col("documents_before") + F.sum("documents").over(inside))
             .withColumn("tokens_within", F.col("tokens_before") + F.sum("tokens").over(inside))
             .withColumn("documents_total", F.col("documents_before") + F.col("documents_from"))
             .withColumn("tokens_total", F.col("tokens_before") + F.col("tokens_from"))
             .withColumn("documents_cut", F.col("documents_total") - F.col("documents_within")))
    return table.select("context_limit", "documents", "documents_within", "tokens_within",
                        (F.col("documents_within") / F.col("documents_total")).alias("share_within"), "documents_cut",
                        (F.col("tokens_within") + F.col("documents_cut") * F.col("context_limit")).alias("tokens_truncated"),
                        "tokens_total")


def at_limits(table: DataFrame, limits: list[int]) -> DataFrame:
    """For each limit, the tokens left when documents are cut there and the
    number of documents cut."""
    wanted = F.explode(F.array(*map(F.lit, limits))).alias("limit")
    return (table.select("context_limit", "documents", wanted).groupBy("limit")
            .agg(F.sum(F.least("context_limit", "limit") * F.col("documents")).alias("tokens_truncated"),
                 F.sum(F.when(F.col("context_limit") > F.col("limit"), F.col("documents")).otherwise(0)).alias("documents_cut")))
