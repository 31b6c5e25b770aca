"""Transaction-log jobs over ``txn_log`` (batch replay of the log).

The labelled log (every distinct record with its outcome) is the one plan
the per-record queries, the dead letters, the counts and the progress all
derive from.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import profiles as pr
from ledgerflow.operators import transactions as tr
from ledgerflow.operators.sequences import first_gap
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return tr.validate_schema(tr.distinct_records(read_table(spark, base_dir, "txn_log")))


def validate_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct record decoded, or rejected as a schema failure."""
    return _records(spark, base_dir).select(
        "partition", "offset", "valid", "merchant_id", "transaction_id", "amount", "event_time")


def dedup_business_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid record with whether it is the first of its transaction id."""
    valid = _records(spark, base_dir).where("valid")
    return tr.dedup(valid).select("partition", "offset", "transaction_id", "kept",
                                  "first_partition", "first_offset")


def enrich_lookup(spark: SparkSession, base_dir: str,
                  lookup: Callable[[str], str] = tr.identity_lookup) -> DataFrame:
    """Each distinct merchant of valid records through the paced lookup."""
    merchants = _records(spark, base_dir).where("valid").select("merchant_id")
    return tr.lookup_merchants(merchants, lookup)


def labelled(spark: SparkSession, base_dir: str,
             lookup: Callable[[str], str] = tr.identity_lookup) -> DataFrame:
    """Every distinct record with its outcome and classification."""
    records = _records(spark, base_dir)
    lookups = tr.lookup_merchants(records.where("valid").select("merchant_id"), lookup)
    return tr.label_outcomes(records, lookups)


def transaction_records(spark: SparkSession, base_dir: str,
                        lookup: Callable[[str], str] = tr.identity_lookup) -> DataFrame:
    """Produced records of the transaction job over the whole log."""
    return tr.produced(labelled(spark, base_dir, lookup))


def dlq_classified(spark: SparkSession, base_dir: str,
                   lookup: Callable[[str], str] = tr.identity_lookup) -> DataFrame:
    """Dead-lettered records with classification and origin headers."""
    return tr.dead_letters(labelled(spark, base_dir, lookup))


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consumed, produced, dead-lettered and skipped record counts."""
    return tr.outcome_counts(labelled(spark, base_dir))


def partition_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next offset after the last produced and last handled record per partition."""
    return tr.partition_progress(labelled(spark, base_dir))


def offset_gap_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per partition: distinct offsets, rows, first missing offset, largest offset."""
    log = read_table(spark, base_dir, "txn_log").select("partition", "offset")
    counts = log.groupBy("partition").agg(
        F.count_distinct("offset").alias("records"), F.count(F.lit(1)).alias("rows"),
        F.max("offset").alias("max_offset"))
    gaps = first_gap(log, "partition", "offset")
    return counts.join(gaps, "partition").select(
        "partition", "records", "rows", F.col("first_gap").cast("bigint"), "max_offset")


CENTS = "cast(amount as decimal(20,2))"


def merchant_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily count and exact cent total of produced transactions per merchant
    by event date (late records count on their event day)."""
    out = transaction_records(spark, base_dir)
    cents = F.expr(CENTS)
    return (out.groupBy("merchant_id", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(cents).cast("decimal(20,2)").alias("total")))


def merchant_daily_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`merchant_aggregates` with the name that each merchant had at the
    end of the day, ``unknown`` if it had none."""
    last_moment = F.date_add("day", 1).cast("timestamp") - F.expr("interval 1 microsecond")
    names = pr.name_periods(read_table(spark, base_dir, "merchant_changelog"))
    named = pr.asof_join(merchant_aggregates(spark, base_dir).withColumn("ts", last_moment), names)
    return named.select("merchant_id", "day", F.coalesce("merchant_name", F.lit("unknown")).alias("merchant_name"),
                        "transactions", "total")


def merchant_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily merchant totals that changed after the midnight at which they were
    reported, because records of that day arrived later."""
    out = labelled(spark, base_dir).where(F.col("outcome") == tr.PRODUCED).withColumn("day", F.to_date("event_time"))
    in_time = F.col("ts") < F.date_add("day", 1).cast("timestamp")
    return (out.groupBy("merchant_id", "day")
            .agg(F.count_if(in_time).alias("reported_transactions"),
                 F.sum(F.when(in_time, F.expr(CENTS)).otherwise(F.lit(0).cast("decimal(20,2)"))).cast("decimal(20,2)").alias("reported_total"),
                 F.count(F.lit(1)).alias("transactions"), F.sum(F.expr(CENTS)).cast("decimal(20,2)").alias("total"),
                 F.max("ts").alias("last_change"))
            .where("transactions > reported_transactions"))


def publish_keyed(spark: SparkSession, base_dir: str, n: int = 12,
                  out_dir: str | None = None) -> DataFrame:
    """Output partition and produced count per merchant.

    Every record is assigned ``pmod(hash(merchant_id), n)``, so a merchant's
    records share one partition whatever its share of the log.  The records
    are written partitioned by ``out_partition`` to ``out_dir``, a folder that
    doesn't exist yet; by default a new one in the shared work folder.
    """
    out = transaction_records(spark, base_dir).withColumn(
        "out_partition", F.pmod(F.hash("merchant_id"), F.lit(n)).cast("int"))
    out_dir = out_dir or new_run_dir(spark, "published")
    schema = out.schema
    out.write.partitionBy("out_partition").parquet(out_dir)
    out = spark.read.schema(schema).parquet(out_dir)
    return out.groupBy("merchant_id", "out_partition").agg(F.count(F.lit(1)).alias("records"))
