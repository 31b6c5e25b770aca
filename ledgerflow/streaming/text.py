"""Text ETL as a stream: validate, upper-case and publish accepted records,
dead-letter rejected ones unchanged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import text as tx
from ledgerflow.streaming.common import file_stream, read_sink, run_available, write_batch

OUTPUT_SCHEMA = "partition int, offset bigint, id string, processed_payload string"
DLQ_SCHEMA = "partition int, offset bigint, key string, value string"
LOG_SCHEMA = "key string, value string, partition int, offset bigint, ts timestamp"


def run_text_stream(spark: SparkSession, source_dir: str, run_dir: str,
                    max_files: int | None = 1,
                    after_output: Callable[[int], None] | None = None) -> None:
    """Process every file now in ``source_dir``; sinks and checkpoint live in
    ``run_dir``.  ``after_output`` is called between the two sink writes of
    each batch (a hook for observing or interrupting a batch)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(tx.accepted(batch), f"{run_dir}/output", batch_id)
        if after_output:
            after_output(batch_id)
        write_batch(tx.rejected(batch), f"{run_dir}/dlq", batch_id)
        batch.unpersist()

    q = (file_stream(spark, source_dir, LOG_SCHEMA, max_files)
         .writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    run_available(q)


def output(spark: SparkSession, run_dir: str) -> DataFrame:
    """Distinct output rows of a text stream run."""
    return read_sink(spark, f"{run_dir}/output", OUTPUT_SCHEMA).distinct()


def dead_letters(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_sink(spark, f"{run_dir}/dlq", DLQ_SCHEMA).distinct()
