"""Typed event ledger as a stream.

The ledger is one global running state (balance, login count, last
``seq``), carried from batch to batch in a small state table with one row
per batch: batch ``n`` starts from the row of the latest earlier batch, so
a re-run or restarted batch continues from exactly the stored state, never
from zero.  Within a batch, running values use the bucketed running sum of
:func:`ledgerflow.operators.ledger.running_totals`.  Of events at or below the
last handled ``seq``, copies are dropped; the others came too late for their
place in the order and are kept in a table of late events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ledger as lg
from ledgerflow.streaming.common import BATCH_COL, file_stream, read_sink, run_available, write_batch

EVENT_SCHEMA = "seq bigint, account_id string, event_type string, value double, ts timestamp"
STATE_SCHEMA = "running_total decimal(28,2), login_count bigint, last_seq bigint"
OUTPUT_SCHEMA = ("seq bigint, event_type string, value double, valid boolean, running_total double, "
                 "login_count bigint, result_value double, line string")


class UnknownEventType(RuntimeError):
    """Raised when ``on_unknown="error"`` and an unregistered type arrives."""


def results(applied: DataFrame, total0, logins0) -> DataFrame:
    """Result rows of applied events given the state before them."""
    df = lg.running_totals(applied)
    total = (F.col("running_total") + F.lit(total0).cast(lg.MONEY)).cast(lg.MONEY)
    logins = F.col("login_count") + F.lit(int(logins0))
    df = df.withColumn("running_total", total).withColumn("login_count", logins)
    total_d = F.col("running_total").cast("double")
    return df.select(
        "seq", "event_type", "value", "valid", total_d.alias("running_total"), "login_count",
        F.when(~F.col("valid"), F.lit(None).cast("double"))
        .when(F.col("event_type") == "login", F.col("login_count").cast("double"))
        .otherwise(total_d).alias("result_value"),
        lg.result_line(F.col("event_type"), F.col("value"), F.col("valid"),
                       F.col("running_total"), F.col("login_count")).alias("line"))


def run_ledger_stream(spark: SparkSession, source_dir: str, run_dir: str,
                      max_files: int | None = 1, on_unknown: str = "reject",
                      registry: lg.Registry | None = None) -> None:
    reg = registry or lg.default_registry()
    state_path = f"{run_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = read_sink(spark, state_path, STATE_SCHEMA, upto_batch=batch_id - 1, keep_batch=True)
        prev = stored.orderBy(F.col(BATCH_COL).desc()).limit(1).collect()
        total0, logins0, last_seq = (prev[0][0], prev[0][1], prev[0][2]) if prev else (0, 0, None)
        in_order = F.lit(True) if last_seq is None else F.col("seq") > F.lit(last_seq)
        handled = read_sink(spark, f"{run_dir}/output", OUTPUT_SCHEMA, upto_batch=batch_id - 1).select("seq")
        write_batch(lg.distinct_events(batch.where(~in_order)).select(*batch.columns).join(handled, "seq", "left_anti"),
                    f"{run_dir}/late", batch_id)
        events = lg.distinct_events(batch.where(in_order))
        applied = reg.apply(events).persist()
        if on_unknown == "error":
            bad = applied.where(~F.col("registered")).orderBy("seq").limit(1).collect()
            if bad:
                raise UnknownEventType(f"unknown event type {bad[0]['event_type']!r} at seq {bad[0]['seq']}")
        write_batch(results(applied, total0, logins0), f"{run_dir}/output", batch_id)
        end = applied.agg(F.sum("balance_delta").cast(lg.MONEY).alias("b"),
                          F.sum("login_delta").cast("bigint").alias("l"),
                          F.max("seq").alias("s"))
        state = end.select(
            (F.lit(total0).cast(lg.MONEY) + F.coalesce("b", F.lit(0).cast(lg.MONEY)))
            .cast(lg.MONEY).alias("running_total"),
            (F.lit(int(logins0)) + F.coalesce("l", F.lit(0).cast("bigint"))).alias("login_count"),
            F.coalesce("s", F.lit(last_seq).cast("bigint")).alias("last_seq"))
        write_batch(state, state_path, batch_id)
        applied.unpersist()

    q = (file_stream(spark, source_dir, EVENT_SCHEMA, max_files)
         .writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_available(q)


def output(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_sink(spark, f"{run_dir}/output", OUTPUT_SCHEMA)


def late_events(spark: SparkSession, run_dir: str) -> DataFrame:
    """Events that arrived after a later ``seq`` had been handled; they are
    not in the balance."""
    return read_sink(spark, f"{run_dir}/late", EVENT_SCHEMA)
