"""The transaction job while merchant lookups fail, and the job that sends
its dead letters through again.

Both add to one output table.  What is already in it decides what a later run
may add, so a transaction is produced once however often a run is stopped or
repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.operators import options
from ledgerflow.operators import transactions as tr
from ledgerflow.operators.outages import look_up
from ledgerflow.session import new_run_dir
from ledgerflow.sources.sinks import write_new
from ledgerflow.sources.tables import read_table

REDRIVE_AT = "2024-04-01 00:00:00"
FAILED = "failed"
BASELINE_DAYS = 20

REPLAYED = ["partition", "offset", "transaction_id", "merchant_id", "outcome", "classification", "attempts", "recovered"]
REDRIVEN = ["partition", "offset", "transaction_id", "merchant_id", "amount", "event_time", "outcome", "enriched_merchant_id"]


def add_produced(labelled: DataFrame, output: str) -> None:
    """Add produced records, keyed by merchant id, to the output table."""
    tr.produced(labelled).withColumn("key", F.col("merchant_id")).write.mode("append").parquet(output)


def replay_with_outages(log: DataFrame, outages: DataFrame, out_dir: str) -> DataFrame:
    """Label every record of the log, each valid one by a lookup of its own.

    Labels are stored in the table ``labelled`` first, so all other tables
    below ``out_dir`` agree: ``output``, ``dead_letters``, ``counts`` and
    ``progress``.  A valid record keeps its payload there only if its lookup
    failed.
    """
    span = log.agg(F.min("ts").alias("since"), F.max("ts").alias("until")).first()
    records = tr.validate_schema(tr.distinct_records(log))
    looked_up = look_up(records.where("valid"), outages, F.col("ts"), span.since, span.until)
    # Only a failed lookup can make a dead letter; other records are sorted without what they came with.
    failed = F.col("status") == "failed"
    looked_up = looked_up.withColumns({name: F.when(failed, F.col(name)) for name in ("key", "value", "topic")})
    labelled = tr.label_looked_up(looked_up, records.where("not valid"))
    # A record after the produced one needs no lookup, nor does an invalid one.
    needless = (F.col("outcome") == tr.SKIPPED) | ~F.col("valid")
    labelled = write_new(labelled.withColumn("attempts", F.when(needless, 0).otherwise(F.col("attempts"))), f"{out_dir}/labelled")
    add_produced(labelled, f"{out_dir}/output")
    write_new(tr.dead_letters(labelled, "topic", "ts"), f"{out_dir}/dead_letters")
    write_new(tr.outcome_counts(labelled), f"{out_dir}/counts")
    write_new(tr.partition_progress(labelled), f"{out_dir}/progress")
    return labelled


def redrive(letters: DataFrame, outages: DataFrame, output: str, out_dir: str, at: str = REDRIVE_AT,
            after_output: Callable[[], None] | None = None) -> DataFrame:
    """Process dead-lettered transactions again, with lookups made at ``at``.

    Adds to the table ``output`` what it doesn't have yet, and writes the
    letters that fail again, unchanged, to ``dead_letters`` below ``out_dir``,
    a new folder.  Stopped between the two writes (where ``after_output`` is
    called) or repeated, a run finds the earlier one's records in ``output``,
    skips them and adds nothing twice.  Schema failures are left alone.
    """
    spark = letters.sparkSession
    records = tr.validate_schema(letters.where(F.col("classification") == tr.PROCESSING_ERROR))
    looked_up = look_up(records, outages, F.lit(at).cast("timestamp"), at, at)
    # Of the large output only the ids of letters leave the scan.
    produced = spark.read.parquet(output).select("transaction_id").join(
        records.select("transaction_id").distinct(), "transaction_id", "left_semi").distinct()
    looked_up = looked_up.join(produced.withColumn("known", F.lit(True)), "transaction_id", "left")
    new = tr.label_looked_up(looked_up.where("known is null"), looked_up.limit(0))
    known = looked_up.where("known").withColumn("outcome", F.lit(tr.SKIPPED))
    outcome = F.when(F.col("outcome") == tr.DEAD_LETTERED, F.lit(FAILED)).otherwise(F.col("outcome"))
    enriched = F.when(F.col("outcome") == tr.PRODUCED, F.col("enriched_merchant_id"))
    labelled = (new.drop("classification").unionByName(known.drop("classification"), allowMissingColumns=True)
                .withColumn("enriched_merchant_id", enriched).withColumn("outcome", outcome))
    labelled = write_new(labelled.drop("known", "recovered"), f"{out_dir}/labelled")
    add_produced(labelled, output)
    if after_output:
        after_output()
    failed = labelled.where(F.col("outcome") == FAILED).select("partition", "offset")
    write_new(letters.join(failed, ["partition", "offset"], "left_semi").select(letters.columns), f"{out_dir}/dead_letters")
    return labelled


def lookup_failure_replay(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome, lookup attempts and recovery of every record when lookups fail
    during outages; see :func:`replay_with_outages` for the tables it writes."""
    out = out_dir or new_run_dir(spark, "lookup_failure_replay")
    return replay_with_outages(read_table(spark, base_dir, "txn_log"), read_table(spark, base_dir, "lookup_outages"), out).select(REPLAYED)


def dead_letter_redrive(spark: SparkSession, base_dir: str, redrive_at: str = REDRIVE_AT) -> DataFrame:
    """Outcome of every dead-lettered transaction when it is processed again
    after the outages; missing ones are added to the replay's output."""
    first, second = new_run_dir(spark, "lookup_failure_replay"), new_run_dir(spark, "dead_letter_redrive")
    lookup_failure_replay(spark, base_dir, first)
    letters = spark.read.parquet(f"{first}/dead_letters").where(F.col("classification") == tr.PROCESSING_ERROR)
    return redrive(letters, read_table(spark, base_dir, "lookup_outages"), f"{first}/output", second, redrive_at).select(REDRIVEN)


def etl_drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily record counts per log partition and metric, with an alert where a
    count is far from that of the :data:`BASELINE_DAYS` days before."""
    out = new_run_dir(spark, "etl_drift_alerts")
    lookup_failure_replay(spark, base_dir, out)
    counts = tr.daily_counts(spark.read.parquet(f"{out}/labelled"))
    before = Window.partitionBy("partition", "metric").orderBy("day").rowsBetween(-BASELINE_DAYS, -1)
    counts = counts.withColumn("history", F.collect_list(F.struct(F.col("records").alias("volume"))).over(before))
    stats = options.history_stats(counts, keys=("partition", "day", "metric", "records"))
    z = options.robust_z(F.col("records"), F.col("median"), F.col("mad"))
    return stats.select("partition", "day", "metric", "records", F.col("n").cast("int").alias("baseline_days"), "median", "mad",
                        z.alias("z"), ((F.col("n") >= options.MIN_HISTORY) & (F.abs(z) > options.Z_THRESHOLD)).alias("alert"))
