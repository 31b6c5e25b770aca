"""Find passages of benchmark items in texts, edited ones included.

Benchmark items are few and texts are many, so texts stay where they are:
each task slides windows as long as an item over its texts and looks them up
among the items.  Distance is counted in words changed, added or left out.

1. Only places that hold enough of an item's rarest words can be close to it.
2. A random walk (CGK embedding) copies a window's words to a longer sequence
   and repeats each word or not by a random bit of the word and step.  Two
   windows a few edits apart fall back into step, so their sequences agree in
   most places: edit distance becomes Hamming distance.
3. Bit-sampling hashes of a few places of that sequence, repeated with new
   random bits, bring close pairs together with the wanted recall.
4. Each pair is confirmed by its exact edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.files import read_part
from ledgerflow.session import new_run_dir

WORD = re.compile(r"[^\W_]+")

#: Characters of benchmark text that a task holds at once; more items are searched for in further passes.
BLOCK_CHARS = 8_000_000

#: Words that a walk covers.  Longer items are looked up in pieces, as walks of
#: distant texts drift apart; of a near passage, one piece at least is as near.
PIECE_WORDS = 60

#: Texts whose windows are walked together.
BLOCK_WORDS = 1 << 20


def passage_distance(item: np.ndarray, text: np.ndarray) -> int:
    """The fewest word edits between an item and any passage of ``text``."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for k, word in enumerate(item, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (text != word))
        row = np.minimum.accumulate(np.concatenate([[k], best]) - steps) + steps
    return int(row.min())


class ItemSearch:
    """An index of benchmark items for windows of any text.

    ``most_edits`` is the share of an item's words that may differ.  With
    ``repeats`` independent walks that each sample ``places`` places, a pair
    whose sequences agree in a share ``s`` of places is missed with
    probability ``(1 - s ** places) ** repeats``; the defaults find pairs at
    the largest distance nine times in ten and exact copies always.
    """

    def __init__(self, items: list[tuple[object, str]], most_edits: float = 0.2, places: int = 2, repeats: int = 16,
                 seed: int = 11):
        self.vocabulary: dict[str, int] = {}
        self.names, self.words = [], []
        for name, text in items:
            words = WORD.findall(text.lower())
            if words:
                self.names.append(name)
                self.words.append(np.array([self.vocabulary.setdefault(word, len(self.vocabulary) + 1) for word in words]))
        self.length = np.array([len(words) for words in self.words], np.int64)
        self.allowed = (most_edits * self.length).astype(np.int64)
        self._index_rare_words()
        self.pieces = [np.linspace(0, length, -(-length // PIECE_WORDS) + 1, dtype=np.int64) for length in self.length.tolist()]
        rng = np.random.default_rng(seed)
        # One random bit per walk, step and kind of word says whether the walk moves on.
        self.steps = rng.integers(0, 2, (2 * min(max(self.length, default=0), PIECE_WORDS), repeats, 64), np.int8)
        self.kind = rng.integers(0, 64, len(self.vocabulary) + 1)
        self.places = rng.random((repeats, places))
        self.keys = [[self.sample(words[low:high], np.zeros(1, np.int64), high - low)[:, 0] for low, high in pairwise(pieces)]
                     for words, pieces in zip(self.words, self.pieces)]

    def _index_rare_words(self) -> None:
        """List the items by their rarest words.  An edit takes away one word
        at most, so a near passage has all of them but ``allowed``."""
        spread = np.bincount(np.concatenate([[0], *map(np.unique, self.words)]), minlength=len(self.vocabulary) + 1)
        lists: list[list[int]] = [[] for _ in spread]
        self.needed = (self.length - self.allowed + 1) // 2
        for item, words in enumerate(self.words):
            rarest = np.argsort(spread[words], kind="stable")[:self.needed[item] + self.allowed[item]]
            for word in set(words[rarest].tolist()):
                lists[word].append(item)
        self.list_size = np.array([len(items) for items in lists])
        self.list_start = np.cumsum(self.list_size) - self.list_size
        self.lists = np.array([item for items in lists for item in items], np.int64)

    def sample(self, stream: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """By walk and window of ``length`` words, a hash of the sampled places."""
        walks = np.arange(len(self.places))[:, None]
        places = np.sort((self.places * 2 * length).astype(np.int64), axis=1)
        due: dict[int, list[int]] = {}
        for walk, steps in enumerate(places.tolist()):
            for step in steps:
                due.setdefault(step, []).append(walk)
        offset, keys = np.zeros((2, len(walks), len(starts)), np.int64)
        for step in range(places.max() + 1):
            # In so few steps, no walk has left its window yet.
            words = (stream[starts + offset] if step < length
                     else np.where(offset < length, stream[starts + np.minimum(offset, length - 1)], 0))
            for walk in due.get(step, ()):
                keys[walk] = keys[walk] * (len(self.vocabulary) + 1) + words[walk]
            offset += self.steps[step][walks, self.kind[words]]
        return keys

    def likely_places(self, stream: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items with the first and last start of windows that hold enough of their rare words."""
        at = np.flatnonzero(self.list_size[stream])
        size = self.list_size[stream[at]]
        inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        item, at = self.lists[np.repeat(self.list_start[stream[at]], size) + inner], np.repeat(at, size)
        order = np.lexsort((at, item))
        item, at = item[order], at[order]
        last = np.arange(len(item)) + self.needed[item] - 1
        inside = np.minimum(last, len(item) - 1)
        reach = self.length[item] + self.allowed[item]
        near = np.flatnonzero((last < len(item)) & (item[inside] == item) & (at[inside] - at < reach))
        first, final = at[inside[near]] - reach[near] + 1, at[near]
        open_item = -1
        for k, low, high in zip(item[near].tolist(), first.tolist(), final.tolist()):
            if k == open_item and low <= end + 1:
                end = max(end, high)
                continue
            if open_item >= 0:
                yield open_item, begin, end
            open_item, begin, end = k, low, high
        if open_item >= 0:
            yield open_item, begin, end

    def hits(self, stream: np.ndarray, item: int, begin: int, end: int) -> np.ndarray:
        """Where, from ``begin`` to ``end``, a passage like the item may start."""
        pieces = self.pieces[item]
        # Edits before a piece move it away from its place in the item.
        slack = self.allowed[item] if len(pieces) > 2 else 0
        found = []
        for low, high, keys in zip(pieces, pieces[1:], self.keys[item]):
            starts = np.arange(max(begin + low - slack, 0), min(end + low + slack, len(stream) - high + low) + 1)
            near = starts[(self.sample(stream, starts, high - low) == keys[:, None]).any(axis=0)] - low
            found += [near - slack, near + slack] if slack else [near]
        return np.concatenate(found)

    def find(self, texts: list[str]) -> list[tuple[int, object, int, int]]:
        """The text's place in the list, the item, the edits and the item's
        words, for each item near a passage of a text."""
        if not texts or not self.words:
            return []
        # No window reaches from one text into the next but over its padding.
        padding = [0] * int((self.length + self.allowed).max())
        codes = [[word or 0 for word in map(self.vocabulary.get, WORD.findall(text.lower()))] + padding for text in texts] + [padding]
        begins = np.cumsum([0, *map(len, codes[:-1])])
        stream = np.concatenate([np.array(words, np.int64) for words in codes])
        nearest: dict[tuple[int, int], int] = {}
        for item, begin, end in self.likely_places(stream):
            text = int(np.searchsorted(begins, end, "right")) - 1
            hits = self.hits(stream, item, max(begin, begins[text]), end)
            if len(hits):
                high = min(hits.max() + self.length[item] + self.allowed[item], begins[text + 1])
                edits = passage_distance(self.words[item], stream[max(hits.min() - self.allowed[item], begins[text]):high])
                if edits <= self.allowed[item]:
                    nearest[text, item] = min(edits, nearest.get((text, item), edits))
        return [(text, self.names[item], edits, int(self.length[item])) for (text, item), edits in nearest.items()]


def blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text) // 4
        if size > BLOCK_WORDS:
            yield start, texts[start:k + 1]
            start, size = k + 1, 0
    yield start, texts[start:]


def find_passages(docs: DataFrame, items: DataFrame, most_edits: float = 0.2, key: str = "doc_id", text: str = "text",
                  item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per text and benchmark item near one of its passages: ``key``,
    ``item_key``, ``edits`` and ``item_words``.

    Case, punctuation and spacing don't count.  Null and wordless texts and
    items match nothing; repeated rows repeat their matches.  Columns other
    than the key and text are not read, whatever their names.  Texts are never
    shuffled; a benchmark beyond :data:`BLOCK_CHARS` takes several passes.
    """
    spark = docs.sparkSession
    total = items.agg(F.sum(F.length(item_text))).first()[0] or 0
    passes = total // BLOCK_CHARS + 1
    key_type, item_type = docs.schema[key].dataType, items.schema[item_key].dataType
    chosen = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = new_run_dir(spark, "benchmark")
    rows = items.where(F.col(item_text).isNotNull()).select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).distinct()
    found = None
    for part in range(passes):
        # Tasks read their items from the shared folder: the driver never holds them.
        block = f"{folder}/items-{part}"
        stored(rows.where(F.expr(f"pmod(xxhash64(text), {passes}) = {part}")), block)

        def search(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            index = ItemSearch(sorted(zip(*(column.to_pylist() for column in read_part(block))), key=repr), most_edits)
            for batch in batches:
                for start, texts in blocks(batch["text"].to_pylist()):
                    hits = [(start + at, *rest) for at, *rest in index.find(texts)]
                    if hits:
                        places, names, edits, words = map(list, zip(*hits))
                        yield pa.RecordBatch.from_arrays(
                            [batch["key"].take(pa.array(places, pa.int64())), pa.array(names), pa.array(edits, pa.int32()),
                             pa.array(words, pa.int32())], names=["key", "item", "edits", "item_words"])

        schema = f"key {key_type.simpleString()}, item {item_type.simpleString()}, edits int, item_words int"
        near = chosen.mapInArrow(search, schema)
        found = near if found is None else found.unionByName(near)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "edits", "item_words")


def without_leaks(docs: DataFrame, matches: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark passage.  Rows without a
    key can't be matched and stay."""
    leaks = matches.select(key).distinct()
    return docs.join(leaks, key, "left_anti").select(docs.columns)
