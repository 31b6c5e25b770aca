"""Benchmark passages hidden in made-up texts, checked by brute force."""

import random

import pytest

from ledgerflow.llm import decontamination
from ledgerflow.llm.decontamination import WORD, ItemSearch, find_passages, passage_distance, without_leaks


def edited(words, edits, rng, vocabulary):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(1, len(words) - 1), rng.randrange(3)
        words[at:at + (kind != 0)] = [] if kind == 1 else [rng.choice(vocabulary)]
    return words


def slow_distance(item, text):
    rows = [0] * (len(text) + 1)
    for k, word in enumerate(item, 1):
        last, rows[0] = rows[:], k
        for j, other in enumerate(text, 1):
            rows[j] = min(last[j] + 1, rows[j - 1] + 1, last[j - 1] + (word != other))
    return min(rows)


def test_edited_passages_are_found(spark):
    rng = random.Random(4)
    vocabulary = [f"word{k}" for k in range(3000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randrange(15, 50)))) for k in range(40)]
    docs, planted = [], set()
    for k in range(300):
        words = rng.choices(vocabulary, k=rng.choice([0, 20, 400]))
        if k % 2:
            item, text = rng.choice(items)
            passage = text.split()
            edits = rng.randrange(int(0.2 * len(passage)) + 1)
            at = rng.randrange(len(words) + 1)
            words[at:at] = edited(passage, edits, rng, vocabulary)
            planted.add((k, item, edits))
        docs.append((k, ",  ".join(words).upper(), "kept"))
    docs += [(None, items[0][1], "kept"), (900, None, "kept"), (901, "", "kept")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (50, None), (51, "..."), items[0]], "item_id long, text string")
    matches = find_passages(frame, bench)
    found = {(row.doc_id, row.item_id): row.edits for row in matches.collect()}
    texts = {key: text for key, text, _ in docs}
    for (doc, item), edits in found.items():
        words = [word.lower() for word in WORD.findall(texts[doc] if doc is not None else items[0][1])]
        assert edits == slow_distance(items[item][1].split(), words)
    sure = {(doc, item) for doc, item, edits in planted if edits == 0}
    assert sure <= found.keys() and (None, 0) in found
    assert len(found.keys() & {(doc, item) for doc, item, _ in planted}) >= 0.95 * len(planted)
    assert found.keys() <= {(doc, item) for doc, item, _ in planted} | {(None, 0)}
    kept = without_leaks(frame, matches)
    assert kept.columns == frame.columns
    assert {row.doc_id for row in kept.collect()} == {*texts} - {doc for doc, _ in found if doc is not None}


@pytest.mark.parametrize("length, count", [(30, 200), (60, 150), (120, 100), (240, 60), (500, 50)])
def test_recall_at_the_largest_distance(length, count):
    rng = random.Random(8)
    vocabulary = [f"word{k}" for k in range(2000)]
    items = [(k, " ".join(rng.choices(vocabulary, k=length))) for k in range(count)]
    index = ItemSearch(items)
    texts = [" ".join(rng.choices(vocabulary, k=40) + edited(text.split(), length // 5, rng, vocabulary)) for _, text in items]
    assert len({text for text, item, *_ in index.find(texts) if text == item}) >= 0.9 * len(items)


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    rng = random.Random(9)
    items = [(k, " ".join(f"word{rng.randrange(900)}" for _ in range(20))) for k in range(60)]
    docs = spark.createDataFrame([(k, f"before {text} after") for k, text in items], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 3000)
    found = find_passages(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id, row.edits) for row in found.collect()) == [(k, k, 0) for k in range(60)]


def test_distance_equals_brute_force():
    import numpy as np
    rng = np.random.default_rng(3)
    for _ in range(200):
        item, text = rng.integers(0, 4, rng.integers(1, 9)), rng.integers(0, 4, rng.integers(0, 15))
        assert passage_distance(item, text) == slow_distance(item.tolist(), text.tolist())


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(docs, none).count() == 0
    assert find_passages(docs.limit(0), none).count() == 0
