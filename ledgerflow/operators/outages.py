"""Merchant lookups that fail during outages and succeed later.

An outage has ``merchant_id, starts_at, ends_at`` (exclusive; null while it
lasts), ``http_status`` and ``failed_calls``.  Status 400 refuses a call for
good; any other failure passes after ``failed_calls`` calls in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.transactions import LOOKUP_ATTEMPTS

REFUSED_STATUS = 400
BIN_SECONDS = 86_400


def time_bin(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / BIN_SECONDS)


def outage_spans(outages: DataFrame, since, until, attempts: int = LOOKUP_ATTEMPTS) -> DataFrame:
    """Spans of time in which a merchant's lookups fail in one way, never
    overlapping: ``merchant_id, bin, from, to, refused, failing`` between
    ``since`` and ``until``, cut at midnight.

    ``failing`` is the largest number of failing calls, at most ``attempts``.
    A running count of each kind of failure over the times at which outages
    begin and end tells which kinds are open, so outages are never compared
    with each other.  Days keep a merchant with many outages in many groups.
    """
    first = F.greatest("starts_at", F.lit(since).cast("timestamp"))
    # An outage that ends at midnight has no part in the next day.
    last = F.least(F.coalesce(F.col("ends_at") - F.expr("interval 1 microsecond"), F.lit(until).cast("timestamp")),
                   F.lit(until).cast("timestamp"))
    kind = F.when(F.col("http_status") == REFUSED_STATUS, attempts + 1).otherwise(F.least("failed_calls", F.lit(attempts)))
    days = (outages.select("merchant_id", "starts_at", "ends_at", kind.alias("kind"), first.alias("first"), last.alias("last"))
            .where("kind > 0 and first <= last and (ends_at is null or starts_at < ends_at)")
            .select("*", F.explode(F.sequence(time_bin(F.col("first")), time_bin(F.col("last")))).alias("bin")))
    midnight = F.timestamp_seconds(F.col("bin") * BIN_SECONDS)
    end = F.timestamp_seconds((F.col("bin") + 1) * BIN_SECONDS)
    begins = F.struct(F.greatest("starts_at", midnight).alias("at"), F.lit(1).alias("change"))
    ends = F.struct(F.least(F.coalesce("ends_at", end), end).alias("at"), F.lit(-1).alias("change"))
    kinds = range(1, attempts + 2)
    turns = (days.select("merchant_id", "bin", "kind", F.explode(F.array(begins, ends)).alias("turn"))
             .groupBy("merchant_id", "bin", F.col("turn.at").alias("from"))
             .agg(*[F.sum(F.when(F.col("kind") == k, F.col("turn.change")).otherwise(0)).alias(f"_{k}") for k in kinds]))
    day = Window.partitionBy("merchant_id", "bin").orderBy("from")
    open_kinds = [F.when(F.sum(f"_{k}").over(day) > 0, k).otherwise(0) for k in kinds]
    return (turns.select("merchant_id", "bin", "from", F.lead("from").over(day).alias("to"), F.greatest(*open_kinds).alias("worst"))
            .where("worst > 0")
            .select("merchant_id", "bin", "from", "to", (F.col("worst") > attempts).alias("refused"),
                    F.when(F.col("worst") <= attempts, F.col("worst")).otherwise(0).alias("failing")))


def look_up(records: DataFrame, outages: DataFrame, at: Column, since, until,
            attempts: int = LOOKUP_ATTEMPTS) -> DataFrame:
    """Add each record's own lookup, made at the time ``at``: ``status`` (``ok``
    or ``failed``), the ``attempts`` it took and the ``enriched_merchant_id``,
    which is the merchant id.

    ``at`` lies between ``since`` and ``until``.  Records meet the spans of
    their merchant's day, of which one at most holds them, so a merchant with
    much of the log is compared with few rows and none of its records repeat.
    """
    spans = outage_spans(outages, since, until, attempts).withColumnRenamed("merchant_id", "_merchant")
    timed = records.withColumn("_at", at)
    met = timed.join(spans, (F.col("merchant_id") == F.col("_merchant")) & (time_bin(F.col("_at")) == F.col("bin"))
                     & (F.col("from") <= F.col("_at")) & (F.col("_at") < F.col("to")), "left")
    failing = F.coalesce("failing", F.lit(0))
    failed = F.coalesce("refused", F.lit(False)) | (failing >= attempts)
    return (met.withColumn("status", F.when(failed, F.lit("failed")).otherwise(F.lit("ok")))
            .withColumn("attempts", F.least(failing + 1, F.lit(attempts)).cast("int"))
            .withColumn("enriched_merchant_id", F.when(~failed, F.col("merchant_id")))
            .drop("_at", "_merchant", "bin", "from", "to", "refused", "failing"))
