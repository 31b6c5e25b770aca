"""Text and merchant-event jobs over ``text_log``, ``merchant_event_log`` and
``merchant_changelog`` (batch replays of the logs).

Each function takes ``(spark, base_dir)`` and returns a DataFrame; the
stream forms of the end-to-end jobs live in :mod:`ledgerflow.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import events as ev
from ledgerflow.operators import profiles as pr
from ledgerflow.operators import text as tx
from ledgerflow.sources.tables import read_table


# --- text log -------------------------------------------------------------------

def validate_nonempty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per text record: valid when its value is present and non-empty."""
    log = read_table(spark, base_dir, "text_log")
    return log.select("partition", "offset", tx.is_nonempty(F.col("value")).alias("valid"))


def uppercase_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-cased payload of every text record with a value."""
    return tx.uppercase_payload(read_table(spark, base_dir, "text_log"))


def dlq_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected text records, key and value unchanged."""
    return tx.rejected(read_table(spark, base_dir, "text_log"))


def text_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted text records, upper-cased (the text job's output as a batch)."""
    return tx.accepted(read_table(spark, base_dir, "text_log"))


# --- merchant events -----------------------------------------------------------

def _validated(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.validate(ev.decode(read_table(spark, base_dir, "merchant_event_log")))


def decode_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every merchant event decoded into typed fields, or marked unparsed."""
    return ev.decode(read_table(spark, base_dir, "merchant_event_log")).select(
        "partition", "offset", "parsed", "id", "merchant_id", "amount")


def validate_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """First rejection reason of every merchant event, or valid."""
    return _validated(spark, base_dir).select("partition", "offset", "valid", "reason")


def branch_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Branch of every merchant event: ``valid`` or the default ``dead_letter``."""
    df = _validated(spark, base_dir)
    return df.select("partition", "offset",
                     ev.route([("valid", F.col("valid"))], "dead_letter").alias("route"))


def rekey_by_merchant(spark: SparkSession, base_dir: str, partitions: int | None = None) -> DataFrame:
    """Valid events keyed by merchant id, hash-partitioned on the new key so
    one merchant's records share an output partition."""
    df = ev.rekey(_validated(spark, base_dir).where("valid"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "key").select("partition", "offset", "old_key", "key")


def project_output(spark: SparkSession, base_dir: str, factor: float = 1.0) -> DataFrame:
    """Valid events as output records with scaled amount and placeholder name."""
    df = ev.project(_validated(spark, base_dir).where("valid"), factor)
    return df.select("partition", "offset", "id", "merchant_id", "merchant_name", "amount")


def dlq_marked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected events under their original key with a marked payload."""
    return ev.dead_letters(_validated(spark, base_dir))


# --- profiles and enrichment ---------------------------------------------------

def changelog_latest(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Latest live profile per merchant, optionally as of a time."""
    return pr.latest(read_table(spark, base_dir, "merchant_changelog"), as_of)


def _snapshot_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    events = _validated(spark, base_dir).where("valid").select(
        "partition", "offset", "merchant_id", "amount")
    snap = pr.latest(read_table(spark, base_dir, "merchant_changelog")).select(
        F.col("merchant_id").alias("_k"), F.col("merchant_name").alias("_name"))
    return events.join(snap, F.col("merchant_id") == F.col("_k"), how)


def enrich_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid events that have a current profile, with its name."""
    return _snapshot_join(spark, base_dir, "inner").select(
        "partition", "offset", "merchant_id", F.col("_name").alias("merchant_name"), "amount")


def enrich_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event with its current profile name, ``unknown`` on a miss."""
    return _snapshot_join(spark, base_dir, "left").select(
        "partition", "offset", "merchant_id",
        F.coalesce("_name", F.lit(ev.UNKNOWN_NAME)).alias("merchant_name"), "amount")


def enriched_asof(events: DataFrame, changelog: DataFrame) -> DataFrame:
    """Valid decoded events with the profile version current at their ``ts``:
    adds ``merchant_name`` (``unknown`` without a live named version) and
    ``matched``."""
    joined = pr.asof_join(events, pr.intervals(changelog), "merchant_id", "left")
    return (joined
            .withColumn("matched", F.coalesce(F.col("live"), F.lit(False)))
            .withColumn("merchant_name", pr.name_or_unknown(F.col("profile_name"), F.col("live")))
            .drop("valid_from", "valid_to", "profile_value", "profile_name", "live"))


def enrich_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event with the merchant name current when it arrived."""
    events = _validated(spark, base_dir).where("valid")
    changelog = read_table(spark, base_dir, "merchant_changelog")
    return enriched_asof(events, changelog).select(
        "partition", "offset", "merchant_id", "merchant_name", "matched")


def render_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published text of every as-of enriched event."""
    events = _validated(spark, base_dir).where("valid")
    changelog = read_table(spark, base_dir, "merchant_changelog")
    df = enriched_asof(events, changelog)
    return df.select("partition", "offset",
                     ev.render(F.col("id"), F.col("merchant_id"), F.col("merchant_name"),
                               F.col("amount")).alias("value"))


def merchant_output(events_log: DataFrame, changelog: DataFrame,
                    factor: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """The merchant job on a set of event rows: ``(output, dead_letters)``.

    Output rows are re-keyed by merchant id, scaled, enriched as of their
    ``ts`` and rendered; dead letters carry the marked payload.
    """
    validated = ev.validate(ev.decode(events_log))
    valid = ev.rekey(validated.where("valid"))
    valid = valid.withColumn("amount", F.col("amount") * F.lit(float(factor)))
    enriched = enriched_asof(valid, changelog)
    out = enriched.select(
        "partition", "offset", "key", "id", "merchant_id", "merchant_name", "amount",
        ev.render(F.col("id"), F.col("merchant_id"), F.col("merchant_name"),
                  F.col("amount")).alias("value"))
    return out, ev.dead_letters(validated)


def merchant_records(spark: SparkSession, base_dir: str, factor: float = 1.0) -> DataFrame:
    """Output records of the merchant job over the whole logs (batch replay)."""
    out, _ = merchant_output(read_table(spark, base_dir, "merchant_event_log"),
                             read_table(spark, base_dir, "merchant_changelog"), factor)
    return out


def profile_output(events_log: DataFrame, changelog: DataFrame) -> DataFrame:
    """Events joined to the profile current at their ``ts`` (no validation),
    keyed by merchant id, as ``[Transaction: ..] -> [Shipping Address: ..]``."""
    events = ev.decode(events_log).withColumn("_join", F.col("merchant_id"))
    joined = pr.asof_join(events.withColumnRenamed("key", "_event_key"), pr.intervals(changelog),
                          "_join", "inner").where(F.col("live"))
    return joined.select(
        "partition", "offset", F.col("_join").alias("key"),
        F.concat(F.lit("[Transaction: "), F.col("value"), F.lit("] -> [Shipping Address: "),
                 F.col("profile_value"), F.lit("]")).alias("value"))


def profile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Output of the profile join job over the whole logs (batch replay)."""
    return profile_output(read_table(spark, base_dir, "merchant_event_log"),
                          read_table(spark, base_dir, "merchant_changelog"))


def profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every name a merchant has had, with the time for which it was current."""
    return pr.name_periods(read_table(spark, base_dir, "merchant_changelog"))
