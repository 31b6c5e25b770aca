"""Runs of words against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from ledgerflow.llm import word_runs
from ledgerflow.llm.word_runs import RunFinder, find_runs, run_digests, runs_of_texts


def every_run(words):
    runs, covered = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            shorter = any(s <= start and end <= s + length for s, length, _ in runs)
            if end - start >= max(24, 3 * period) and not shorter:
                runs.append((start, end - start, period))
            start = end - period + 1
    return sorted(runs)


def periodic_text(rng):
    """Made-up words: random ones between passages that repeat, some nested."""
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices("abc", k=rng.randint(0, 30))
        unit = rng.choices("ab" if rng.random() < 0.5 else "abcdefgh", k=rng.randint(1, 40))
        if rng.random() < 0.3:
            unit = unit[:3] * 9 + unit
        words += (unit * 12)[:rng.randint(1, 6 * len(unit))]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    texts = [periodic_text(rng) for _ in range(250)]
    found = list(runs_of_texts(" ".join(words).encode() for words in texts))
    assert [runs for runs, _ in found] == [every_run(words) for words in texts]
    assert sum(len(runs) for runs, _ in found) > 200


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_words_may_come_in_pieces_of_any_size(piece):
    rng = random.Random(piece)
    for _ in range(20):
        words = np.array([ord(word) for word in periodic_text(rng)] * 2)
        finder = RunFinder(len(words))
        for at in range(0, len(words), piece):
            finder.append(words[at:at + piece])
        assert finder.runs() == every_run(words.tolist())


def test_collapsed_text_keeps_one_period_of_each_run():
    text = "start " + "one two three " * 10 + "end"
    (runs, collapsed), = runs_of_texts([text.encode()])
    assert runs == [(1, 30, 3)] and collapsed == b"start one two three end"


def test_long_text_of_one_word_is_one_run(monkeypatch):
    monkeypatch.setattr(word_runs, "PIECE", 5000)
    (runs, collapsed), = runs_of_texts([b"word " * 300_000])
    assert runs == [(0, 300_000, 1)] and collapsed == b"word"


def test_odd_rows(spark):
    again = "a b " * 12
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (None, again, "x"), (4, again, "x"), (4, again, "x"),
            (5, "a b " * 24, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = {}
    for row in find_runs(docs).collect():
        found.setdefault(row.doc_id, []).append(([tuple(run) for run in row.runs], row.collapsed))
    assert found == {1: [([], "")], 2: [([], "")], 3: [([], "")], None: [([(0, 24, 2)], "a b")],
                     4: [([(0, 24, 2)], "a b")] * 2, 5: [([(0, 24, 1)], "a b")]}
    assert find_runs(docs.limit(0)).collect() == []


def test_first_of_the_runs_that_repeat_most_is_described(spark):
    text = "x " * 24 + "y z " * 30 + "v " * 30
    row = run_digests(find_runs(spark.createDataFrame([(1, text), (2, "no runs")], "doc_id int, text string"))).collect()
    assert row[0][1:6] == (3, 24, 60, 2, 30_000) and row[1][1:6] == (0, None, None, None, None)
