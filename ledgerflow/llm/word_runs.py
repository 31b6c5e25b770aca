"""Passages that say the same words over and over.

A run is a stretch of consecutive words with a period: words that far apart
are equal, three times over at least, and no neighbouring word goes on with
it.  Runs are found while the words of texts are appended.  Every completed
block of 8, 16, 32 ... words has a catcher.  Each appended word completes one
block of each size, which one catcher compares with its own block.  Equal
blocks begin a square, a passage said twice in a row, or soon break off; those
in a row at one distance merge into one stretch, whose ends are then found
word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A stretch that repeats three times and has 24 words or more holds a whole
#: block of 8, or of the largest power of two up to its period, and the copy of
#: that block one period later.
LEAST_REPEATS = 3
LEAST_WORDS = 24
LEAST_BLOCK = 8

#: Words appended at once.
PIECE = 1 << 17

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class Blocks:
    """Fingerprints of all blocks of ``size`` words, by the word at which they
    begin, and the squares that the catchers of this size have found.

    A catcher's block begins at a multiple of ``size``.  It is compared with
    the blocks that begin ``size`` to ``2 * size - 1`` words later, of the
    smallest size also with nearer ones.
    """

    def __init__(self, size: int):
        self.size = size
        self.first = 0
        self.prints = np.empty(0, np.uint64)
        self.doubled = 0
        lags = {1} if size > LEAST_BLOCK else {0, 1} if size == LEAST_BLOCK else {}
        self.equal_before = {lag: np.zeros(size, bool) for lag in lags}
        self.caught: list[tuple[np.ndarray, np.ndarray]] = []

    def append(self, prints: np.ndarray) -> np.ndarray:
        """Compare the blocks that were completed last with the caught ones,
        and return the fingerprints of newly completed blocks of twice the size."""
        starts = np.arange(len(prints)) + self.first + len(self.prints)
        self.prints = np.concatenate([self.prints, prints])
        for lag, before in self.equal_before.items():
            blocks = (starts // self.size - lag) * self.size
            equal = (self.prints[np.maximum(blocks - self.first, 0)] == prints) & (blocks >= 0) & (blocks < starts)
            row = np.concatenate([before, equal])
            self.equal_before[lag] = row[len(equal):]
            # The first of equal blocks in a row stands for all of them.
            heads = np.flatnonzero(equal & ~row[:len(equal)])
            self.caught.append((blocks[heads], starts[heads] - blocks[heads]))
        left = self.prints[self.doubled - self.first:max(len(self.prints) - self.size, 0)]
        right = self.prints[self.doubled - self.first + self.size:][:len(left)]
        self.doubled += len(left)
        # No later block looks back further than two blocks.
        old = max(len(self.prints) - 2 * self.size, 0)
        self.first, self.prints = self.first + old, self.prints[old:]
        return mixed(left, right)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    prints = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    return (prints ^ (prints >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def agreeing(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words in a row are equal from ``left`` and ``right`` on, going
    forwards (``step`` 1) or backwards (-1)."""
    total, size = 0, 32
    while True:
        size = min(size, len(words) - right if step > 0 else left + 1)
        if size <= 0:
            return total
        low, high = (left, right) if step > 0 else (left + 1 - size, right + 1 - size)
        differ = (words[low:low + size] != words[high:high + size])[::step]
        if differ.any():
            return total + int(differ.argmax())
        total, left, right, size = total + size, left + step * size, right + step * size, 2 * size


class RunFinder:
    """Finds the runs of a growing sequence of numbered words, of which none
    is longer than ``longest``."""

    def __init__(self, longest: int):
        self.words = np.empty(0, np.int64)
        self.sizes = [Blocks(1 << k) for k in range(max(longest // LEAST_REPEATS, LEAST_BLOCK).bit_length())]

    def append(self, words: np.ndarray) -> None:
        self.words = np.concatenate([self.words, words])
        prints = mixed(words.astype(np.uint64), np.uint64(1))
        for blocks in self.sizes:
            prints = blocks.append(prints)

    def runs(self) -> list[tuple[int, int, int]]:
        """Start, length and period of every run so far, in this order."""
        found, reach = [], np.zeros(len(self.words), np.int64)
        for blocks in self.sizes:
            if not blocks.caught:
                continue
            begins, periods = map(np.concatenate, zip(*blocks.caught))
            # Both blocks inside a run of a shorter period belong to that run.
            new = (blocks.size == LEAST_BLOCK) | (reach[begins] < begins + periods + blocks.size)
            order = np.lexsort((begins[new], periods[new]))
            for begin, period in zip(begins[new][order].tolist(), periods[new][order].tolist()):
                start = begin - agreeing(self.words, begin - 1, begin - 1 + period, -1)
                end = begin + period + agreeing(self.words, begin, begin + period, 1)
                if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period) and reach[start] < end:
                    found.append((start, end - start, period))
                    reach[start:end] = np.maximum(reach[start:end], end)
        return sorted(found)


def runs_of_texts(texts: Iterator[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and the text without their repetitions.  Short
    texts are searched together, each followed by a word of its own."""
    group: list[list[bytes]] = []
    size = 0
    for text in texts:
        group.append(text.split())
        size += len(group[-1]) + 1
        if size >= PIECE:
            yield from runs_of_group(group)
            group, size = [], 0
    yield from runs_of_group(group)


def runs_of_group(group: list[list[bytes]]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    if not group:
        return
    numbers = count()
    number = defaultdict(numbers.__next__)
    finder = RunFinder(max(map(len, group)))
    numbered = np.concatenate([np.array([*map(number.__getitem__, words), next(numbers)], np.int64) for words in group])
    for at in range(0, len(numbered), PIECE):
        finder.append(numbered[at:at + PIECE])
    ends = np.cumsum([len(words) + 1 for words in group])
    by_text = defaultdict(list)
    for start, length, period in finder.runs():
        text = int(np.searchsorted(ends, start, side="right"))
        by_text[text].append((start - int(ends[text]) + len(group[text]) + 1, length, period))
    for text, words in enumerate(group):
        if runs := by_text.get(text, []):
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = compress(words, kept.tolist())
        yield runs, b" ".join(words)


def word_runs(text: Column) -> Column:
    """``runs`` of a text, each with ``start`` (word number from 0), ``length``
    and ``period`` in words, by start, then period; and ``collapsed``, its words
    joined by spaces, where of each run only the first period is left.  A null
    or empty text has no runs and collapses to an empty one."""
    @F.arrow_udf("struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>")
    def search(texts: pa.Array) -> pa.Array:
        found = runs_of_texts(text.as_py() or b"" for text in texts.cast(pa.binary()))
        runs, collapsed = zip(*found) if len(texts) else ((), ())
        rows = pa.array([[dict(zip(("start", "length", "period"), run)) for run in row] for row in runs], pa.list_(RUN))
        return pa.StructArray.from_arrays([rows, pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          names=["runs", "collapsed"])

    return search(text)


def find_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``runs`` and ``collapsed`` as
    :func:`word_runs` gives them.

    Words are what ASCII white space separates; whole texts are searched.
    Repeated rows and rows without a key come back as they came, and other
    columns are not read, whatever their names.  There is no shuffle: a task
    needs room for the words of its longest text.
    """
    return (docs.select(F.col(key).alias("key"), word_runs(F.col(text)).alias("found"))
            .select(F.col("key").alias(key), "found.runs", "found.collapsed"))


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """What :func:`find_runs` found, as counts and SHA-256 digests for comparing
    corpora: the number of runs, the run that repeats most often (ties: the
    first, then that with the shortest period; nulls without runs), and digests
    of the list of runs and of the collapsed text."""
    most = F.expr("""reduce(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (best, run) -> if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("most", most)
            .select(key, F.size("runs").cast("bigint").alias("n_runs"), "most.*",
                    F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
