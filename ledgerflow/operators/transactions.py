"""Transaction-log operators: schema validation, de-duplication by business
key, external lookup, outcome labelling, dead letters and progress.

A record is a distinct ``(partition, offset)`` of the log; a row landed twice
counts once.  Records are handled in ``(ts, partition, offset)`` order.  The
outcome rule is "first success wins": a valid record whose transaction id
was already produced is skipped; a record whose lookup fails is dead-lettered
and does not mark its id, so a later copy may still be produced.

Every rule is a window or aggregate keyed by transaction id or merchant, so
no step needs a global order: the transaction id has no hot values, and the
merchant lookup runs once per distinct merchant.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json import json_integer, json_number, json_object, json_string
from ledgerflow.functions.rows import one_per_key, with_value

TXN_SCHEMA = "merchantId: variant, transactionId: variant, amount: variant, eventTimestampMs: variant"

#: Dead-letter classifications.
SCHEMA_VALIDATION = "SCHEMA_VALIDATION"
PROCESSING_ERROR = "PROCESSING_ERROR"
#: Outcomes of a handled record.
PRODUCED, SKIPPED, DEAD_LETTERED = "produced", "skipped", "dead_lettered"
#: Lookup settings: attempts in all, pause between attempts, concurrent
#: lookups and calls per second over the whole job.
LOOKUP_ATTEMPTS = 3
LOOKUP_PAUSE_S = 0.5
LOOKUP_CONCURRENCY = 20
LOOKUP_RATE = 100.0


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; rows landed twice are copies."""
    return one_per_key(log, ["partition", "offset"])


def validate_schema(records: DataFrame) -> DataFrame:
    """Add ``valid`` and the decoded ``merchant_id, transaction_id, amount,
    event_time`` (null for invalid records).

    Valid means the value is a UTF-8 JSON object whose merchantId and
    transactionId are non-null strings, amount a non-null number (a JSON
    string is rejected) and eventTimestampMs a non-null integer.  Values are
    kept exactly as given.
    """
    text = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    df = with_value(records, "_json", json_object(text, TXN_SCHEMA, allowNonNumericNumbers="false"))
    df = with_value(df, "_e", F.struct(json_string(F.col("_json.merchantId")).alias("merchant_id"),
                                       json_string(F.col("_json.transactionId")).alias("transaction_id"),
                                       json_number(F.col("_json.amount")).alias("amount"),
                                       F.timestamp_millis(json_integer(F.col("_json.eventTimestampMs"))).alias("event_time")))
    fields = ["merchant_id", "transaction_id", "amount", "event_time"]
    valid = F.lit(True)
    for field in fields:
        valid = valid & F.col(f"_e.{field}").isNotNull()
    return (df.withColumn("valid", valid)
            .withColumns({field: F.when(F.col("valid"), F.col(f"_e.{field}")) for field in fields}).drop("_e", "_json"))


def _order_key() -> Column:
    return F.struct("ts", "partition", "offset")


def first_by_key(valid: DataFrame, key: str = "transaction_id",
                 eligible: Column | None = None) -> DataFrame:
    """Add ``first``: the smallest ``(ts, partition, offset)`` among the key's
    rows (restricted to ``eligible`` rows when given), via one window
    partitioned by the business key."""
    w = Window.partitionBy(key)
    order = _order_key()
    if eligible is not None:
        order = F.when(eligible, order)
    return valid.withColumn("first", F.min(order).over(w))


def dedup(valid: DataFrame) -> DataFrame:
    """``kept`` for the first record of each transaction id; later copies are
    skipped.  Keys never expire."""
    df = first_by_key(valid)
    return (df.withColumn("kept", _order_key() == F.col("first"))
            .withColumn("first_partition", F.col("first.partition"))
            .withColumn("first_offset", F.col("first.offset"))
            .drop("first"))


# --- external lookup -------------------------------------------------------

class LookupError_(Exception):
    """Base of lookup failures."""


class TransientLookupError(LookupError_):
    """A failure worth retrying (timeouts, throttling)."""


class PermanentLookupError(LookupError_):
    """A failure that retrying cannot fix."""


def identity_lookup(merchant_id: str) -> str:
    """Default lookup: the enriched merchant id is the merchant id itself."""
    return merchant_id


#: The default lookup calls no service, so it needs no pacing.  A lookup
#: function is paced unless it carries ``paced = False``.
identity_lookup.paced = False


def is_paced(lookup: Callable[[str], str]) -> bool:
    return bool(getattr(lookup, "paced", True))


def _lookup_partition(lookup: Callable[[str], str], rate_per_task: float, attempts: int,
                      pause_s: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    interval = 1.0 / rate_per_task if rate_per_task > 0 else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_call = time.monotonic()
        for batch in batches:
            out, status = [], []
            for mid in batch["merchant_id"]:
                result, ok = None, False
                for attempt in range(attempts):
                    now = time.monotonic()
                    if now < next_call:
                        time.sleep(next_call - now)
                    next_call = max(now, next_call) + interval
                    try:
                        result, ok = lookup(mid), True
                        break
                    except PermanentLookupError:
                        break
                    except Exception:
                        if attempt + 1 < attempts:
                            time.sleep(pause_s)
                out.append(result if ok else None)
                status.append("ok" if ok else "failed")
            yield pd.DataFrame({"merchant_id": batch["merchant_id"],
                                "enriched_merchant_id": out, "status": status})
    return run


def lookup_merchants(merchants: DataFrame, lookup: Callable[[str], str] = identity_lookup,
                     concurrency: int = LOOKUP_CONCURRENCY, rate: float = LOOKUP_RATE,
                     attempts: int = LOOKUP_ATTEMPTS, pause_s: float = LOOKUP_PAUSE_S) -> DataFrame:
    """Look up each distinct merchant once, returning failures as data.

    The merchants are spread over ``concurrency`` tasks, so at most that many
    lookups run at once, and each task paces its calls to
    ``rate / concurrency`` per second, so the job stays under ``rate``.  A
    transient failure is retried until ``attempts`` calls were made; a
    :class:`PermanentLookupError` is not retried.  Lookups must be
    idempotent: a task retried by Spark repeats its calls.
    """
    per_task = rate / concurrency if is_paced(lookup) else 0.0
    fn = _lookup_partition(lookup, per_task, attempts, pause_s)
    return (merchants.select("merchant_id").distinct()
            .repartition(concurrency, "merchant_id")
            .mapInPandas(fn, "merchant_id string, enriched_merchant_id string, status string"))


# --- outcomes ----------------------------------------------------------------

def label_outcomes(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Give every distinct record one ``outcome`` and, for dead letters, a
    ``classification``.

    ``records`` come from :func:`validate_schema`; ``lookups`` from
    :func:`lookup_merchants`.  Per transaction id the first record (by
    ``(ts, partition, offset)``) whose lookup succeeded is produced; valid
    records after it are skipped; valid records before it (or all, when none
    succeeded) whose lookup failed are dead-lettered.
    """
    return label_looked_up(records.where(F.col("valid")).join(lookups, "merchant_id", "left"), records.where(~F.col("valid")))


def label_looked_up(valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Label valid records by the ``status`` of their lookups, as
    :func:`label_outcomes` does, and invalid ones as schema failures.

    ``recovered`` marks a produced record whose transaction id had failed
    before.  Only valid records take part in the per-id window, so the null
    ids of invalid records never gather in one window partition.
    """
    by_id = Window.partitionBy("transaction_id")
    order = _order_key()
    outcome = (F.when(F.col("first").isNotNull() & (order == F.col("first")), F.lit(PRODUCED))
               .when(F.col("first").isNotNull() & (order > F.col("first")), F.lit(SKIPPED))
               .otherwise(F.lit(DEAD_LETTERED)))
    labelled_valid = (valid.withColumn("first", F.min(F.when(F.col("status") == "ok", order)).over(by_id))
                      .withColumn("outcome", outcome)
                      .withColumn("classification", F.when(F.col("outcome") == DEAD_LETTERED,
                                                           F.lit(PROCESSING_ERROR)))
                      .withColumn("recovered", (F.col("outcome") == PRODUCED) & (F.min(order).over(by_id) < order))
                      .drop("first"))
    labelled_invalid = (invalid.withColumn("outcome", F.lit(DEAD_LETTERED))
                        .withColumn("classification", F.lit(SCHEMA_VALIDATION))
                        .withColumn("recovered", F.lit(False)))
    return labelled_valid.unionByName(labelled_invalid, allowMissingColumns=True)


def produced(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("outcome") == PRODUCED).select(
        "partition", "offset", "transaction_id", "merchant_id", "amount", "event_time",
        "enriched_merchant_id")


def dlq_headers(classification: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Dead-letter headers, in order, with UTF-8 text values."""
    def h(k: str, v: Column) -> Column:
        return F.struct(F.lit(k).alias("key"), v.cast("string").cast("binary").alias("value"))
    return F.array(h("failure-classification", classification), h("original-topic", topic),
                   h("original-partition", partition), h("original-offset", offset))


def dead_letters(labelled: DataFrame, *others: str) -> DataFrame:
    """Failed records unchanged, with classification and origin headers, and
    the columns ``others``."""
    return labelled.where(F.col("outcome") == DEAD_LETTERED).select(
        "partition", "offset", "key", "value", "classification", *others,
        dlq_headers(F.col("classification"), F.col("topic"), F.col("partition"),
                    F.col("offset")).alias("headers"))


def count_columns() -> list[Column]:
    """Aggregates that count consumed, produced, dead-lettered and skipped records."""
    return [F.count(F.lit(1)).alias("consumed"),
            *[F.count_if(F.col("outcome") == outcome).alias(name) for name, outcome in
              [("produced", PRODUCED), ("dead_lettered", DEAD_LETTERED), ("skipped", SKIPPED)]]]


def outcome_counts(labelled: DataFrame) -> DataFrame:
    """One row: consumed, produced, dead-lettered and skipped records."""
    return labelled.agg(*count_columns())


def partition_progress(labelled: DataFrame) -> DataFrame:
    """Per partition: next offset after the last produced and after the last
    handled record (-1 when nothing was produced)."""
    return labelled.groupBy("partition").agg(
        F.coalesce(F.max(F.when(F.col("outcome") == PRODUCED, F.col("offset"))) + 1,
                   F.lit(-1).cast("bigint")).alias("next_produced"),
        (F.max("offset") + 1).alias("next_handled"))


def daily_counts(labelled: DataFrame) -> DataFrame:
    """Records per log partition, day and metric: ``consumed``, each outcome
    and each reason of dead letters.  Every partition has every day of the log,
    so one that stalls shows as zeros."""
    metric = F.coalesce("classification", "outcome")
    counts = (labelled.groupBy("partition", F.to_date("ts").alias("day"))
              .agg(F.count(F.lit(1)).alias("consumed"),
                   *[F.count_if(metric == name).alias(name) for name in (PRODUCED, SKIPPED, SCHEMA_VALIDATION, PROCESSING_ERROR)]))
    days = labelled.agg(F.sequence(F.to_date(F.min("ts")), F.to_date(F.max("ts"))).alias("days"))
    grid = labelled.select("partition").distinct().join(F.broadcast(days)).select("partition", F.explode("days").alias("day"))
    names = [name for name in counts.columns if name not in ("partition", "day")]
    return (grid.join(counts, ["partition", "day"], "left").fillna(0, names)
            .unpivot(["partition", "day"], names, "metric", "records"))
