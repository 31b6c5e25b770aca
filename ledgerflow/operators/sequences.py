"""Group audits over integer members: first gap, checksum gap, leave-one-out
product, container totals and container merges.

Each is written as aggregates and anti-joins keyed by ``(group, value)``
rather than by sorting a whole group in one task, so a group holding a
large share of the rows is reduced by partial aggregation before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Integers that one row of :func:`_blocks` covers.  Half the bits of a 64-bit
#: integer, so that sums of bits never overflow.
BLOCK_BITS = 5
BLOCK = 1 << BLOCK_BITS


def _blocks(df: DataFrame, group: str, value: Column) -> DataFrame:
    """The distinct values of each group, a row for every :data:`BLOCK`
    neighbouring integers: the block's number ``_b`` and its values as
    ``_bits``.  Null values share a row whose ``_b`` and ``_bits`` are null.

    Setting bits takes a fixed amount of memory for a row, repeated values
    are dropped before the shuffle, and what follows has few rows to keep.
    """
    value = value.cast("bigint")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(BLOCK - 1).cast("int"))
    return df.groupBy(group, F.shiftright(value, BLOCK_BITS).alias("_b")).agg(F.bit_or(bit).alias("_bits"))


def _values(block: Column, bits: Column) -> Column:
    """The values that a row of :func:`_blocks` stands for."""
    held = F.filter(F.sequence(F.lit(0), F.lit(BLOCK - 1)), lambda i: F.getbit(bits, i) == 1)
    return F.transform(held, lambda i: block * BLOCK + i)


def first_gap(df: DataFrame, group: str, value: str, out: str = "first_gap") -> DataFrame:
    """Smallest integer >= 0 absent from each group's values.

    Nulls and negatives are ignored, duplicates allowed; a group with no
    usable value gives 0.  The candidates are 0, the first gap inside each
    block of integers, and the start of each block that is missing after a
    full one; only full blocks have to look for their successor.
    """
    blocks = _blocks(df, group, F.when(F.col(value) >= 0, F.col(value)))
    # The ones below the lowest zero.
    leading = F.bit_count(F.col("_bits").bitwiseAND(F.bitwise_not(F.col("_bits") + 1)))
    inside = blocks.select(group, "_b", F.when(leading < BLOCK, F.col("_b") * BLOCK + leading).alias("_gap"))
    after_full = (blocks.where(leading == BLOCK).select(group, (F.col("_b") + 1).alias("_b"))
                  .join(blocks, [group, "_b"], "left_anti").select(group, "_b", (F.col("_b") * BLOCK).alias("_gap")))
    return (inside.unionByName(after_full).groupBy(group)
            .agg(F.when(F.min("_b") == 0, F.min("_gap")).otherwise(F.lit(0)).cast("bigint").alias(out)))


def missing_by_checksum(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: ``n`` = largest distinct value and ``missing`` =
    ``n(n+1)/2`` minus the sum of the distinct values."""
    distinct_vals = (df.where(F.col(value).isNotNull())
                     .select(group, F.col(value).cast("bigint").alias("_v")).distinct())
    agg = distinct_vals.groupBy(group).agg(F.max("_v").alias("_n"), F.sum("_v").alias("_s"))
    missing = F.expr("_n * (_n + 1) div 2 - _s")
    return (df.select(group).distinct().join(agg, group, "left")
            .select(group, F.col("_n").cast("int").alias("n"), missing.alias("missing")))


#: Distinct integers other than 0, 1 and -1 have |v| >= 2, so a product of
#: 64 of them exceeds 64 bits: a member whose other non-zero members number
#: more than this bound can only get null (or 0 when a zero is among them).
EXACT_GROUP_LIMIT = 65


def _product_without(members: Column, member: Column) -> Column:
    """Exact 64-bit product of the non-zero members other than ``member``;
    null on overflow.  -1 comes first, as it could bring a product that is
    one too large back into range."""
    sign = F.when((member != -1) & F.array_contains(members, F.lit(-1).cast("bigint")), -1).otherwise(1).cast("bigint")
    return F.aggregate(members, sign, lambda product, other: F.when(
        (other == member) | other.isin(0, -1), product).otherwise(F.try_multiply(product, other)))


def leave_one_out_product(df: DataFrame, group: str, value: str) -> DataFrame:
    """For each distinct non-null member of a group, the product of the other
    members as a 64-bit integer, without division; 1 for a group of one,
    null on overflow.

    Zeros are counted separately, so a zero among the others gives 0 even
    when the non-zero product would overflow.  Group sizes come from a
    partial aggregation; only groups small enough for the product to fit
    (at most :data:`EXACT_GROUP_LIMIT` + 1 non-zero members) are gathered in
    an array, whose members are multiplied.  Larger groups, however hot, are
    answered from their counts alone, row by row.
    """
    kind = df.schema[value].dataType
    blocks = _blocks(df.where(F.col(value).isNotNull() & F.col(group).isNotNull()), group, F.col(value))
    zeros = F.when(F.col("_b") == 0, F.col("_bits").bitwiseAND(1)).otherwise(0)
    large = (blocks.groupBy(group).agg(F.sum(F.bit_count("_bits") - zeros).alias("_nz"), F.sum(zeros).alias("_z"))
             .where(F.col("_nz") > EXACT_GROUP_LIMIT + 1))

    small = (blocks.join(large, group, "left_anti").groupBy(group)
             .agg(F.flatten(F.collect_list(_values(F.col("_b"), F.col("_bits")))).alias("_all")))
    has_zero = F.array_contains("_all", F.lit(0).cast("bigint"))
    products = F.transform("_all", lambda m: F.struct(m.alias("m"), F.when(
        has_zero & (m != 0), F.lit(0).cast("bigint")).otherwise(_product_without(F.col("_all"), m)).alias("product")))
    exact = small.select(group, F.explode(products).alias("_p")).select(
        group, F.col("_p.m").cast(kind).alias(value), "_p.product")

    members = blocks.join(large, group).select(group, "_z", F.explode(_values(F.col("_b"), F.col("_bits"))).alias("_m"))
    bounded = members.select(group, F.col("_m").cast(kind).alias(value),
                             F.when((F.col("_z") > 0) & (F.col("_m") != 0), F.lit(0).cast("bigint")).alias("product"))
    return exact.unionByName(bounded)


def container_totals(containers: DataFrame, items: DataFrame, container: str,
                     item_container: str, weight: str) -> DataFrame:
    """Per container: item count and total of non-null weights (0 when none).

    Items are pre-aggregated per container before the join, so the join
    moves one row per container.
    """
    per = items.groupBy(F.col(item_container).alias(container)).agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col(weight).cast("double")).alias("_w"))
    return (containers.select(container).distinct().join(per, container, "left")
            .select(container, F.coalesce("items", F.lit(0).cast("bigint")).alias("items"),
                    F.coalesce("_w", F.lit(0.0)).alias("total_weight")))


def merge_into_first(totals: DataFrame, owners: DataFrame, container: str,
                     owner: str) -> DataFrame:
    """Append every container's items to its owner's first (smallest)
    container; sources keep their own items.

    A target ends with its owners' total over all containers, so the merge
    is two aggregations instead of copying item rows.  Containers without
    an owner, and an owner's only container, form no pairs.
    """
    t = totals.join(owners.select(container, owner), container, "left")
    per_owner = (t.where(F.col(owner).isNotNull()).groupBy(owner)
                 .agg(F.min(container).alias("_target"), F.count(container).alias("_owned"), F.sum("items").alias("_oi"),
                      F.sum("total_weight").alias("_ow")))
    joined = t.join(per_owner, owner, "left")
    is_target = F.coalesce((F.col(container) == F.col("_target")) & (F.col("_owned") > 1), F.lit(False))
    return joined.select(
        container, is_target.alias("is_target"),
        F.when(is_target, F.col("_oi")).otherwise(F.col("items")).cast("bigint").alias("items"),
        F.when(is_target, F.col("_ow")).otherwise(F.col("total_weight")).alias("total_weight"))
