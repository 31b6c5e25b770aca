"""Manifests against trees built in one piece."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerflow.llm import merkle
from ledgerflow.llm.merkle import build_manifest, proof_digest, rebuilt_root


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """The root of a list of leaves, and the other digests on each leaf's way."""
    level, groups, proofs = leaves, [[i] for i in range(len(leaves))], ["" for _ in leaves]
    while len(level) > 1:
        above, wider = [], []
        for at in range(0, len(level), 16):
            run = level[at:at + 16]
            for k, members in enumerate(groups[at:at + 16]):
                for i in members:
                    proofs[i] += "".join(run[:k] + run[k + 1:])
            above.append(digest(*run))
            wider.append(sum(groups[at:at + 16], []))
        level, groups = above, wider
    return level[0], proofs


def expected(rows):
    """(id, leaf, subroot, root, digest of the proof) of every row."""
    by_group = {}
    for row in rows:
        by_group.setdefault(row[1], []).append((row[0], leaf(*row)))
    names = sorted(by_group, key=lambda name: (name is not None, (name or "").encode()))
    found = {name: sorted(by_group[name], key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for name in names}
    subroots = {name: tree([d for _, d in found[name]]) for name in names}
    root, above = tree([subroots[name][0] for name in names])
    return sorted((str(key), d, subroots[name][0], root, digest(subroots[name][1][i] + above[k]))
                  for k, name in enumerate(names) for i, (key, d) in enumerate(found[name]))


def manifest_rows(docs):
    manifest = build_manifest(docs, ["doc_id", "source", "text"])
    rows = manifest.withColumn("proof", proof_digest(F.col("proof"))).collect()
    return sorted((str(row.doc_id), row.leaf, row.subroot, row.root, row.proof) for row in rows)


def test_equals_a_tree_built_in_one_piece(spark):
    rng = random.Random(3)
    sizes = {"a": 1, "b": 16, "c": 17, "é": 300, None: 2, "": 5, "hot": 4500} | {f"s{i}": 1 for i in range(20)}
    names = [name for name, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(10 ** 6), len(names))
    rows = [(i, name, f"text {i}") for i, name in zip(ids, names)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    assert manifest_rows(docs) == expected(rows)


def test_repeated_and_odd_rows(spark):
    rows = [(1, "a", None), (1, "a", None), (1, "a", ""), (None, "a", "-"), (None, None, None), (2, None, "ß" * 90_000)]
    rows += [(7, "a", "same")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert manifest_rows(docs) == expected(rows)
    assert manifest_rows(docs.limit(0)) == []
    assert manifest_rows(spark.createDataFrame(rows[:1], docs.schema)) == expected(rows[:1])


def test_climbing_in_several_sweeps_changes_nothing():
    """The nodes above 5000 leaves, one sweep at a time."""
    import pyarrow as pa

    leaves = [digest(str(i)) for i in range(5000)]

    def batches(digests):
        rows = [{"tree": "t", "position": i, "nodes": len(digests), "digest": d} for i, d in enumerate(digests)]
        return iter([pa.RecordBatch.from_pylist(rows[:100]), pa.RecordBatch.from_pylist(rows[100:])] if rows[100:]
                    else [pa.RecordBatch.from_pylist(rows)])

    while len(leaves) > 1:
        above = [row for batch in merkle.climb(batches(leaves)) for row in batch.to_pylist()]
        assert [row["position"] for row in above] == list(range(-(-len(leaves) // merkle.TILE)))
        leaves = [row["digest"] for row in above]
    assert leaves[0] == tree([digest(str(i)) for i in range(5000)])[0]


def test_changed_copies_are_found(spark):
    docs = spark.range(100).selectExpr("id as doc_id", "'s' as source", "concat('Text ', id) as text", "1 as leaf_")
    docs = docs.withColumn("copy", merkle.row_digest("doc_id", "source", F.expr("if(id % 7 = 0, lower(text), text)".replace("id", "doc_id"))))
    checked = build_manifest(docs, ["doc_id", "source", "text"], carried=["copy", "leaf_"]).withColumn(
        "same", rebuilt_root(F.col("copy"), F.col("proof")) == F.col("root"))
    assert {row.doc_id for row in checked.where("not same").collect()} == set(range(0, 100, 7))
