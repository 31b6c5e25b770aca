"""Text-log operators: validate, upper-case and dead-letter free-text records.

A record is accepted when its value is present and non-empty; white space
is a valid payload and the key is never checked.  Accepted payloads are
upper-cased with full Unicode case mappings (``ß`` -> ``SS``, ``ﬁ`` -> ``FI``)
and no locale rules, so a payload may grow.  Everything here is a built-in
column expression, so a job runs as one scan with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_nonempty(value: Column) -> Column:
    """True when ``value`` is non-null with length > 0; never null."""
    return F.coalesce(value.isNotNull() & (F.length(value) > 0), F.lit(False))


def reject_reason(value: Column) -> Column:
    """``null_value`` or ``empty_value`` for a rejected text record, else null."""
    return F.when(value.isNull(), F.lit("null_value")).when(
        F.length(value) == 0, F.lit("empty_value"))


def with_validity(log: DataFrame) -> DataFrame:
    return log.withColumn("valid", is_nonempty(F.col("value")))


def uppercase_payload(log: DataFrame) -> DataFrame:
    """``id`` = key and ``payload`` = upper-cased value, for non-null values."""
    return log.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("key").alias("id"), F.upper("value").alias("payload"))


def accepted(log: DataFrame) -> DataFrame:
    """Output records of the text job: accepted rows, upper-cased."""
    return log.where(is_nonempty(F.col("value"))).select(
        "partition", "offset", F.col("key").alias("id"),
        F.upper("value").alias("processed_payload"))


def rejected(log: DataFrame) -> DataFrame:
    """Dead letters of the text job: key and value exactly as read."""
    return log.where(~is_nonempty(F.col("value"))).select("partition", "offset", "key", "value")
