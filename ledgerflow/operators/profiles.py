"""Merchant-profile changelog: latest snapshot, version intervals and
as-of enrichment.

The changelog is a compacted topic: every row is a version of one key's
profile, a null value deletes the key, and versions of a key are ordered by
``(ts, offset)``.

Enrichment follows the replay rule "each event sees the latest version of
its merchant whose ``ts`` is not after the event's, versions first on equal
``ts``".  Instead of sorting events and versions together per merchant (a
window that would put a hot merchant's events in one task), each version
becomes a validity interval ``[valid_from, valid_to)`` and events are joined
to intervals on the merchant key with a range condition.  The interval
table is as small as the changelog, so adaptive execution broadcasts it
whenever its measured size allows; otherwise the join is a sort-merge join
whose skewed event partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json import json_object

PROFILE_SCHEMA = "merchantName: string"


def profile_name(value: Column) -> Column:
    """``merchantName`` of a profile value; null when it does not parse or lacks it."""
    return json_object(value, PROFILE_SCHEMA)["merchantName"]


def latest(changelog: DataFrame, as_of=None) -> DataFrame:
    """Latest live version per key: ``merchant_id, value, merchant_name, ts, offset``.

    One partial aggregation per key (``max_by`` over ``(ts, offset)``); keys
    whose latest version is a tombstone are dropped.
    """
    cl = changelog
    if as_of is not None:
        cl = cl.where(F.col("ts") <= F.to_timestamp(F.lit(str(as_of))))
    latest_row = F.max_by(F.struct("value", "ts", "offset"), F.struct("ts", "offset"))
    return (cl.groupBy(F.col("key").alias("merchant_id"))
            .agg(latest_row.alias("v"))
            .where(F.col("v.value").isNotNull())
            .select("merchant_id", "v.value", profile_name(F.col("v.value")).alias("merchant_name"),
                    "v.ts", "v.offset"))


def intervals(changelog: DataFrame) -> DataFrame:
    """Each version with the ``ts`` of the key's next version (``valid_to``).

    A version superseded by one with the same ``ts`` gets an empty interval.
    Columns: ``merchant_id, valid_from, valid_to, value, merchant_name, live``.
    """
    w = Window.partitionBy("key").orderBy("ts", "offset")
    return (changelog.select("key", "ts", "offset", "value")
            .withColumn("valid_to", F.lead("ts").over(w))
            .select(F.col("key").alias("merchant_id"), F.col("ts").alias("valid_from"),
                    "valid_to", F.col("value").alias("profile_value"),
                    profile_name(F.col("value")).alias("profile_name"),
                    F.col("value").isNotNull().alias("live")))


def asof_join(events: DataFrame, versions: DataFrame, key_col: str = "merchant_id",
              how: str = "left") -> DataFrame:
    """Attach to each event the version current at its ``ts``.

    ``versions`` comes from :func:`intervals`.  Each event matches at most
    one interval; with ``how="left"`` unmatched events keep null profile
    columns.  A null event key never matches.
    """
    v = versions.withColumnRenamed("merchant_id", "_vkey")
    cond = ((F.col(key_col) == F.col("_vkey"))
            & (F.col("ts") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    return events.join(v, cond, how).drop("_vkey")


def name_or_unknown(name: Column, live: Column, unknown: str = "unknown") -> Column:
    return F.when(F.coalesce(live, F.lit(False)) & name.isNotNull(), name).otherwise(F.lit(unknown))


def name_periods(changelog: DataFrame) -> DataFrame:
    """Which name each merchant had from when to when: ``merchant_id,
    merchant_name, valid_from, valid_to`` (exclusive; null while it lasts).

    Of versions with equal ``ts`` the last one counts.  A version without a
    readable name ends the current one; one that repeats it changes nothing.
    """
    by_key = Window.partitionBy("key")
    order = ["ts", "offset", "partition"]
    versions = (changelog.select("key", *order, profile_name(F.col("value")).alias("name"))
                .withColumn("next", F.lead("ts").over(by_key.orderBy(*order))).where("next is null or next > ts"))
    # In the first version of a key the name before counts as none.
    changes = (versions.withColumn("before", F.lag("name").over(by_key.orderBy("ts"))).where(~F.col("name").eqNullSafe(F.col("before")))
               .withColumn("valid_to", F.lead("ts").over(by_key.orderBy("ts"))))
    return changes.where("name is not null").select(
        F.col("key").alias("merchant_id"), F.col("name").alias("merchant_name"), F.col("ts").alias("valid_from"), "valid_to")
