"""Profile table kept current from the changelog stream.

Each micro-batch reduces its versions to the latest per key by
``(ts, offset)`` and merges them into the stored table: a newer version
replaces the stored one, an older one never does, and a tombstone removes
the key (it is kept as a deletion marker so an older version arriving later
cannot revive the key).  The table is stored as one snapshot per batch;
batch ``n`` reads the snapshot of the latest earlier batch, so a re-run
batch rebuilds the same snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.profiles import profile_name
from ledgerflow.streaming.common import BATCH_COL, file_stream, read_sink, run_available

LOG_SCHEMA = "key string, value string, partition int, offset bigint, ts timestamp"
TABLE_SCHEMA = "merchant_id string, value string, ts timestamp, offset bigint"


def merge_versions(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest version per merchant over the stored rows and a batch of
    changelog rows, tombstones kept."""
    incoming = batch.select(F.col("key").alias("merchant_id"), "value", "ts", "offset")
    both = current.select("merchant_id", "value", "ts", "offset").unionByName(incoming)
    best = F.max_by(F.struct("value", "ts", "offset"), F.struct("ts", "offset"))
    return (both.groupBy("merchant_id").agg(best.alias("v"))
            .select("merchant_id", "v.value", "v.ts", "v.offset"))


def run_profile_merge(spark: SparkSession, source_dir: str, run_dir: str,
                      max_files: int | None = 1) -> None:
    table = f"{run_dir}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = read_sink(spark, table, TABLE_SCHEMA, upto_batch=batch_id - 1, keep_batch=True)
        last = stored.agg(F.max(BATCH_COL)).first()[0]
        current = stored.where(F.col(BATCH_COL) == last).drop(BATCH_COL) if last is not None \
            else stored.drop(BATCH_COL)
        merged = merge_versions(current, batch)
        (merged.withColumn(BATCH_COL, F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COL).parquet(table))

    q = (file_stream(spark, source_dir, LOG_SCHEMA, max_files)
         .writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_available(q)


def profile_table(spark: SparkSession, run_dir: str) -> DataFrame:
    """The live rows of the latest stored snapshot."""
    stored = read_sink(spark, f"{run_dir}/table", TABLE_SCHEMA, keep_batch=True)
    last = stored.agg(F.max(BATCH_COL)).first()[0]
    snap = stored.where(F.col(BATCH_COL) == last) if last is not None else stored
    return (snap.where(F.col("value").isNotNull())
            .select("merchant_id", "value", profile_name(F.col("value")).alias("merchant_name"),
                    "ts", "offset"))
