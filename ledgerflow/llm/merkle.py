"""A manifest that proves which rows a dataset holds.

Each row has a digest, its leaf.  The leaves of a group, such as a source, are
hashed together 16 at a time until one digest remains, and so are those of the
groups.  The last one, the root, stands for the whole dataset.  A row's proof
lists the other digests on its way up: with these, anyone who has the root can
tell whether a copy of the row is unchanged.

Trees are worked through by time-forward processing.  Nodes are labelled so
that a parent comes after its children.  A priority queue, ordered by label,
delivers the children's digests to each parent as its turn comes.  The queue's
near end is a heap in a task, which holds some digests of each level.  What
goes further up than :data:`TILE_LEVELS` is stored and sorted by Spark, and
begins the next sweep.  The sweeps are then repeated in reverse, from the root
down: each node hands its children its own proof, which ends theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.session import new_run_dir

FANOUT = 16

#: Levels that one sweep climbs, and the nodes below one of its results.
TILE_LEVELS = 3
TILE = FANOUT ** TILE_LEVELS

NODE = "tree string, position bigint, nodes bigint, digest string"
PROOF = "array<struct<before: string, after: string>>"
PROOF_ARROW = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def row_digest(*columns: str | Column) -> Column:
    """The SHA-256 of some values, each with its length, so that no two rows
    share one: ``-`` for null, else UTF-8 bytes, colon, value."""
    def field(column):
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def together(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def levels_above(nodes: int) -> int:
    """How many levels a sweep climbs in a tree whose lowest level has ``nodes``."""
    return next(level for level in range(TILE_LEVELS + 1) if level == TILE_LEVELS or FANOUT ** level >= nodes)


def numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree``, from 0, and the tree's
    ``nodes``.  Rows are sorted over all tasks; equal ones keep their places."""
    keys = ["tree", *order, "_row"]
    ordered = (rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id()).withColumn("_at", F.monotonically_increasing_id()).drop("_row"))
    ordered = stored(ordered, folder)
    tree = Window.partitionBy("tree")
    parts = ordered.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    before = F.coalesce(F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.withColumn("_before", before - F.col("_first")).withColumn("nodes", F.sum("_rows").over(tree))
    return (ordered.join(parts.drop("_first", "_rows"), ["tree", "_part"])
            .withColumn("position", F.col("_at") + F.col("_before")).drop("_part", "_at", "_before"))


def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes :data:`TILE_LEVELS` above those given, or the roots of lower
    trees.  Nodes come in order of tree and position."""
    queue: list[tuple] = []
    done: list[tuple] = []

    def send(tree: str, level: int, index: int, nodes: int, digest: str) -> None:
        if level == levels_above(nodes):
            done.append((tree, index, -(-nodes // TILE), digest))
        else:
            # A parent's label is the last leaf that it can have, then its level.
            parent = index // FANOUT
            last = (parent + 1) * FANOUT ** (level + 1) - 1
            heappush(queue, ((tree, last, level + 1), index, nodes, digest))

    def visit_before(label: tuple | None) -> None:
        while queue and (label is None or queue[0][0] < label):
            (tree, last, level), index, nodes, digest = heappop(queue)
            children = [digest]
            while queue and queue[0][0] == (tree, last, level):
                children.append(heappop(queue)[-1])
            send(tree, level, index // FANOUT, nodes, together(children))

    def results() -> pa.RecordBatch:
        rows = [dict(zip(("tree", "position", "nodes", "digest"), row)) for row in done]
        done.clear()
        return pa.RecordBatch.from_pylist(rows, pa.schema([("tree", pa.string()), ("position", pa.int64()),
                                                           ("nodes", pa.int64()), ("digest", pa.string())]))

    for batch in batches:
        for tree, position, nodes, digest in zip(*(batch[name].to_pylist() for name in ("tree", "position", "nodes", "digest"))):
            visit_before((tree, position, 0))
            send(tree, 0, position, nodes, digest)
        yield results()
    visit_before(None)
    yield results()


def hand_down(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Add the proof of each node below one that :func:`climb` gave, whose own
    proof is in ``above``."""
    nodes = nodes.sort_by("position")
    levels = [nodes["digest"].to_pylist()]
    for _ in range(levels_above(nodes["nodes"][0].as_py())):
        levels.append([together(levels[-1][at:at + FANOUT]) for at in range(0, len(levels[-1]), FANOUT)])
    proofs = [[(step["before"], step["after"]) for step in above["proof"][0].as_py()]]
    for digests in reversed(levels[:-1]):
        runs = ["".join(digests[at:at + FANOUT]) for at in range(0, len(digests), FANOUT)]
        size = len(digests[0])
        proofs = [[(runs[at // FANOUT][:at % FANOUT * size], runs[at // FANOUT][(at % FANOUT + 1) * size:]),
                   *proofs[at // FANOUT]] for at in range(len(digests))]
    before, after = ([step[side] for proof in proofs for step in proof] for side in (0, 1))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], names=["before", "after"])
    offsets = pa.array(range(0, len(steps) + 1, len(proofs[0])) if proofs[0] else [0] * (len(proofs) + 1), pa.int32())
    nodes = nodes.append_column("proof", pa.ListArray.from_arrays(offsets, steps))
    top = above["subroot"][0].as_py()
    return nodes.append_column("subroot", pa.array([top] * len(nodes), pa.string()))


def sweep_up(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """``leaves``, the nodes that each sweep reaches, and at last the roots."""
    sweeps = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while True:
        tile = F.expr(f"position div {TILE}")
        ordered = (sweeps[-1].select("tree", "position", "nodes", "digest").repartition("tree", tile)
                   .sortWithinPartitions("tree", "position"))
        sweeps.append(stored(ordered.mapInArrow(climb, NODE), f"{folder}/sweep-{len(sweeps)}"))
        most = -(-most // TILE)
        if most <= 1:
            return sweeps


def sweep_down(sweeps: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of :func:`sweep_up` with their ``proof`` and ``subroot``;
    ``above`` has those of each root."""
    for nodes in reversed(sweeps[:-1]):
        fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
        tiles = nodes.groupBy("tree", F.expr(f"position div {TILE}").alias("tile"))
        above = (tiles.cogroup(above.select("tree", "position", "proof", "subroot").groupBy("tree", "position"))
                 .applyInArrow(hand_down, f"{fields}, proof {PROOF}, subroot string"))
    return above


def build_manifest(docs: DataFrame, columns: list[str], key: str = "doc_id", group: str = "source",
                   carried: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``leaf`` (the digest of
    ``columns``), ``subroot`` (that of its group), ``root``, ``proof`` and the
    columns ``carried``.

    Leaves are ordered by ``key``, nulls first, equal ones by digest; groups by
    name, null being a group of its own.  Repeated rows are leaves of their
    own.  A proof has one step for each level, with the digests before and
    after the node; see :func:`rebuilt_root`.  No task holds more than 4096
    leaves at once, however large a group is.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = docs.select(tree.alias("tree"), F.col(key).alias("key"), row_digest(*columns).alias("digest"),
                       F.struct(F.lit(0).alias("_"), *(carried or [])).alias("carried"))
    leaves = numbered(stored(rows, f"{folder}/leaves"), ["key", "digest"], f"{folder}/ordered")
    in_groups = sweep_up(leaves, f"{folder}/groups")
    groups = in_groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = numbered(groups, ["group"], f"{folder}/subroots")
    over_groups = sweep_up(groups, f"{folder}/dataset")
    top = over_groups[-1].select("tree", "position", "digest", F.array().cast(PROOF).alias("proof"), F.lit("").alias("subroot"))
    root = top.first()
    proven = sweep_down(over_groups, top)
    subroots = proven.select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("position"), "proof",
                             F.col("digest").alias("subroot"))
    return sweep_down(in_groups, stored(subroots, f"{folder}/proven")).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root and root.digest).cast("string").alias("root"),
        "proof", *(F.col(f"carried.{name}").alias(name) for name in carried or []))


def rebuilt_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
