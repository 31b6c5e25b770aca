"""Merchant ETL and profile join as streams over the event log and the
profile changelog.

Both logs are read as file streams and unioned; each micro-batch
(1) appends its changelog versions to the stored version table (the join
state, one partition per batch), (2) enriches its events as of their ``ts``
against every version stored so far, restricted to the batch's merchants,
and (3) writes output and dead letters.  The changelog source has no
per-trigger limit so it never falls behind the events it applies to.
All three writes are per-batch partition overwrites, so a re-run batch
replaces its own rows: output is exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.events import decode
from ledgerflow.plans.merchant import merchant_output, profile_output
from ledgerflow.streaming.common import file_stream, read_sink, run_available, write_batch

LOG_SCHEMA = "key string, value string, partition int, offset bigint, ts timestamp"
VERSION_SCHEMA = LOG_SCHEMA
OUTPUT_SCHEMA = ("partition int, offset bigint, key string, id string, merchant_id string, "
                 "merchant_name string, amount double, value string")
DLQ_SCHEMA = "partition int, offset bigint, key string, value string"
PROFILE_OUTPUT_SCHEMA = "partition int, offset bigint, key string, value string"

EVENT, CHANGELOG = "event", "changelog"


def _union_stream(spark: SparkSession, events_dir: str, changelog_dir: str,
                  max_files: int | None) -> DataFrame:
    events = file_stream(spark, events_dir, LOG_SCHEMA, max_files).withColumn("side", F.lit(EVENT))
    versions = file_stream(spark, changelog_dir, LOG_SCHEMA, None).withColumn(
        "side", F.lit(CHANGELOG))
    return events.unionByName(versions)


def _store_versions(spark: SparkSession, batch: DataFrame, run_dir: str,
                    batch_id: int) -> DataFrame:
    cols = ["key", "value", "partition", "offset", "ts"]
    write_batch(batch.where(F.col("side") == CHANGELOG).select(*cols),
                f"{run_dir}/versions", batch_id)
    return read_sink(spark, f"{run_dir}/versions", VERSION_SCHEMA, upto_batch=batch_id)


def run_merchant_stream(spark: SparkSession, events_dir: str, changelog_dir: str, run_dir: str,
                        factor: float = 1.0, max_files: int | None = 1) -> None:
    """Run the merchant job over every file now in both folders."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions = _store_versions(spark, batch, run_dir, batch_id)
        events = batch.where(F.col("side") == EVENT).drop("side")
        keys = decode(events).select(F.col("merchant_id").alias("key")).distinct()
        relevant = versions.join(keys, "key", "left_semi")
        out, dlq = merchant_output(events, relevant, factor)
        write_batch(out, f"{run_dir}/output", batch_id)
        write_batch(dlq, f"{run_dir}/dlq", batch_id)
        batch.unpersist()

    q = (_union_stream(spark, events_dir, changelog_dir, max_files)
         .writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_available(q)


def run_profile_stream(spark: SparkSession, events_dir: str, changelog_dir: str, run_dir: str,
                       max_files: int | None = 1) -> None:
    """Run the profile join job over every file now in both folders."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        versions = _store_versions(spark, batch, run_dir, batch_id)
        events = batch.where(F.col("side") == EVENT).drop("side")
        keys = decode(events).select(F.col("merchant_id").alias("key")).distinct()
        out = profile_output(events, versions.join(keys, "key", "left_semi"))
        write_batch(out, f"{run_dir}/output", batch_id)
        batch.unpersist()

    q = (_union_stream(spark, events_dir, changelog_dir, max_files)
         .writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_available(q)


def output(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_sink(spark, f"{run_dir}/output", OUTPUT_SCHEMA)


def profile_join_output(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_sink(spark, f"{run_dir}/output", PROFILE_OUTPUT_SCHEMA)


def dead_letters(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_sink(spark, f"{run_dir}/dlq", DLQ_SCHEMA)
