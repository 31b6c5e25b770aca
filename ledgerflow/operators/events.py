"""Merchant-event operators: decode, validate, route, re-key, project,
dead-letter and render.

Each takes and returns a DataFrame in the log's row shape (``key``,
``value``, ``partition``, ``offset``, ``ts``) plus derived columns, so the
same functions serve the batch replay and every micro-batch of the stream.
Values are decoded strictly, with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.json import json_number, json_object
from ledgerflow.functions.rows import with_value

EVENT_SCHEMA = "id: string, merchantId: string, amount: variant"

#: Text written for a rejected event that did not decode, and the prefix of
#: the JSON written for one that did.
NULL_EVENT = "null-event"
INVALID_PREFIX = "invalid:"
#: Merchant name used when no profile is known.
UNKNOWN_NAME = "unknown"
#: Template of a published merchant record (the amount has two decimals,
#: rounded half up).
OUTPUT_TEMPLATE = "OutputEvent{id=%s merchantId=%s merchantName=%s amount=%s}"


def decode(log: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``parsed`` and the typed fields ``id``, ``merchant_id``, ``amount``.

    ``parsed`` is true when the value is a JSON object (``{}`` included);
    otherwise the fields are null.  Fields are not trimmed; a literal
    ``NaN`` amount stays NaN, and an amount given as text is null.
    """
    return (with_value(log, "_e", json_object(F.col(value_col), EVENT_SCHEMA))
            .withColumn("parsed", F.col("_e").isNotNull())
            .withColumn("id", F.col("_e.id"))
            .withColumn("merchant_id", F.col("_e.merchantId"))
            .withColumn("amount", json_number(F.col("_e.amount")))
            .drop("_e"))


def reason(key: Column, parsed: Column, amount: Column) -> Column:
    """First rejection that applies: ``bad_key``, ``null_event``, ``bad_amount``.

    Zero and NaN amounts pass (``NaN < 0`` is false); a key of white space
    is not empty.
    """
    return (F.when(key.isNull() | (key == ""), F.lit("bad_key"))
            .when(~parsed, F.lit("null_event"))
            .when(amount.isNull() | (amount < 0), F.lit("bad_amount")))


def validate(decoded: DataFrame) -> DataFrame:
    """Add ``reason`` and ``valid`` to decoded events."""
    return (decoded.withColumn("reason", reason(F.col("key"), F.col("parsed"), F.col("amount")))
            .withColumn("valid", F.col("reason").isNull()))


def route(predicates: list[tuple[str, Column]], default: str) -> Column:
    """Branch name of the first predicate that holds (null counts as false)."""
    expr = None
    for name, pred in predicates:
        cond = F.coalesce(pred, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def rekey(valid: DataFrame) -> DataFrame:
    """Key each valid event by its merchant id, keeping the old key."""
    return valid.withColumn("old_key", F.col("key")).withColumn("key", F.col("merchant_id"))


def project(valid: DataFrame, factor: float = 1.0) -> DataFrame:
    """Scale the amount and set the placeholder merchant name."""
    return (valid.withColumn("amount", F.col("amount") * F.lit(float(factor)))
            .withColumn("merchant_name", F.lit(UNKNOWN_NAME)))


def marked_value(parsed: Column, id_: Column, merchant_id: Column, amount: Column) -> Column:
    """Dead-letter payload: ``null-event``, or ``invalid:`` plus the event as
    JSON with fields id, merchantId, amount in that order, nulls kept."""
    as_json = F.to_json(F.struct(id_.alias("id"), merchant_id.alias("merchantId"),
                                 amount.alias("amount")), {"ignoreNullFields": "false"})
    return F.when(~parsed, F.lit(NULL_EVENT)).otherwise(F.concat(F.lit(INVALID_PREFIX), as_json))


def dead_letters(validated: DataFrame) -> DataFrame:
    """Rejected events under their original key with a marked payload."""
    return validated.where(~F.col("valid")).select(
        "partition", "offset", "key",
        marked_value(F.col("parsed"), F.col("id"), F.col("merchant_id"),
                     F.col("amount")).alias("value"))


def text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def two_decimals(x: Column) -> Column:
    """``x`` with two decimals rounded half up; ``NaN`` and ``null`` as words."""
    return F.when(x.isNull(), F.lit("null")).otherwise(F.format_string("%.2f", x))


def render(id_: Column, merchant_id: Column, merchant_name: Column, amount: Column) -> Column:
    """The published text of an enriched merchant event."""
    return F.format_string(OUTPUT_TEMPLATE, text_or_null(id_), text_or_null(merchant_id),
                           text_or_null(merchant_name), two_decimals(amount))
