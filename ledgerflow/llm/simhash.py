"""Near-duplicate texts by SimHash fingerprints a few bits apart.

The bits of a fingerprint are counted in segments of two, which maps it to a
point of a grid.  Two fingerprints ``d`` bits apart lie at most ``d`` steps
apart there (Manhattan distance), so a range join on that grid, over the
cells within half the range of each point, finds every candidate.  Candidates
are then verified exactly in the same manner: two fingerprints at most
``max_bits`` apart meet in a code half that many flips away from each.  Both
steps send a fixed number of rows per different fingerprint, however many
copies a text has, and never form pairs within a group.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components, stored
from ledgerflow.session import new_run_dir

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42

#: Shingle hashes whose bits are counted at once, to bound memory on long texts.
BLOCK = 1 << 15


def simhash(text: str, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a whole text: a bit is set when more
    than half of the word shingles' XXH64 hashes have it."""
    from xxhash import xxh64_intdigest

    words = WORD.findall(text.encode().lower())
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(spans), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans[at:at + BLOCK]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * set_bits > len(spans), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of a text as a long; a text without words, or null, has 0."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(row.as_py() or "", shingle_words) for row in texts], pa.int64())

    return prints(text)


#: The number of set bits in each pair of bits, packed into those two bits.
GRID_POINT = """((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & 6148914691236517205L)
    | shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & 6148914691236517205L, 1)"""

#: A point and its neighbours one step away.  A coordinate runs from 0 to 2:
#: flipping its low bit swaps 0 and 1, flipping both of its bits swaps 1 and 2.
GRID_STEP = """concat(array({0}),
    transform(filter(sequence(0, 62, 2), i -> (shiftrightunsigned({0}, i) & 3) < 2), i -> {0} ^ shiftleft(1L, i)),
    transform(filter(sequence(0, 62, 2), i -> (shiftrightunsigned({0}, i) & 3) > 0), i -> {0} ^ shiftleft(3L, i)))"""

#: A code and the codes one flipped bit away.
FLIP_STEP = "concat(array({0}), transform(sequence(0, 63), i -> {0} ^ shiftleft(1L, i)))"


def ball(center: str, step: str, radius: int) -> Column:
    """All codes up to ``radius`` steps from the column ``center``."""
    codes = f"array({center})"
    for k in range(radius):
        codes = f"array_distinct(flatten(transform({codes}, c{k} -> {step.format(f'c{k}')})))"
    return F.expr(codes)


def fingerprint_links(prints: DataFrame, folder: str, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect the different fingerprints of ``prints``
    exactly as all pairs at most ``max_bits`` apart would."""
    far, near = (max_bits + 1) // 2, max_bits // 2
    cells = prints.select("fingerprint", F.expr(GRID_POINT).alias("point"))
    reach = cells.select("fingerprint", F.explode(ball("point", GRID_STEP, far)).alias("cell"))
    crowded = stored(reach.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
                     .where("low < high").select("cell"), f"{folder}/crowded-cells")
    candidates = reach.join(crowded, "cell", "left_semi").select("fingerprint").distinct()
    codes = (candidates.select("fingerprint", F.explode(ball("fingerprint", FLIP_STEP, far)).alias("code"))
             .withColumn("near", F.expr(f"bit_count(fingerprint ^ code) <= {near}")))
    # A code gathers only fingerprints within its few flips, never a large group.
    met = codes.groupBy("code").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
                                    F.collect_list("fingerprint").alias("members"))
    return met.where("a is not null and size(members) > 1").select("a", F.explode("members").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fingerprint`` and
    ``component_id``, the smallest key that chains of links reach.

    Fingerprints at most ``max_bits`` apart are linked; texts without words
    share the fingerprint 0.  A repeated row comes back as often as it came.
    Rows with a null key belong to their group but don't name it.  Other
    columns of ``docs`` are not read, whatever their names.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "simhash")
    rows = stored(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                  f"{folder}/fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("first_key")), f"{folder}/distinct")
    links = fingerprint_links(prints, folder, max_bits)
    roots = connected_components(spark, links, f"{folder}/components")
    members = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = stored(members.join(prints, F.col("node") == F.col("fingerprint")).select("fingerprint", "root", "first_key"),
                    f"{folder}/linked")
    named = stored(linked.groupBy("root").agg(F.min("first_key").alias("component_id")), f"{folder}/named")
    linked = linked.join(named, "root").select("fingerprint", "component_id")
    groups = stored(prints.join(linked, "fingerprint", "left")
                    .select("fingerprint", F.coalesce("component_id", "first_key").alias("component_id")), f"{folder}/groups")
    return rows.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_first(docs: DataFrame, groups: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without those that :func:`near_duplicates` puts in a group
    named by another key.  Rows without a key can't be told apart and stay."""
    copies = groups.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
