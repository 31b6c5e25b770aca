"""Row-set helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value, where rows sharing a key are copies.

    The landed tables promise that rows equal in their key are whole-row
    copies, so removing repeated rows leaves one per key.  It is a
    hash aggregation on the row with map-side partial aggregation, so
    copies never cross the shuffle.  (``keys`` documents which key the
    copies share.)
    """
    return df.distinct()


def smallest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` value: the smallest of the key's rows, for
    inputs whose rows sharing a key may differ."""
    others = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*others)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]))


def with_value(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with the costly ``value`` as column ``name``, worked out once per
    row.  A plain column would be worked out again in every filter and column
    that uses it, because Spark moves filters below it by copying it."""
    return df.select("*", F.explode(F.array(value)).alias(name))
