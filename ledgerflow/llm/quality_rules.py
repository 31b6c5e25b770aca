"""Quality rules for texts, learned as an ordered list of threshold tests.

A few counts describe each text.  From labelled texts, sequential covering
learns rules such as ``symbol_share > 0.08 and words > 60``: each rule grows
condition by condition while it separates better, is then pruned on texts set
aside, and takes the texts it covers out of the rest.  The result is a short
list that people can read, applied as one Spark conditional expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.quality_classifier import sample_labels

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_distinct_words")

#: What the learned thresholds may test: shares, so that length alone decides nothing.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def count_text(text: str) -> tuple[int, ...]:
    """The :data:`COUNTS` of a whole text: words and their characters,
    symbols, lines with a word that equal an earlier line, words that lie in a
    three-word window found again in the text, ASCII capitals, and different
    words."""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    data = text.encode()
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(codes), len(data) - len(data.translate(None, CAPITALS)), len(numbers))


def repeated_words(codes: np.ndarray, window: int = 3) -> int:
    if len(codes) <= window:
        return 0
    windows = codes[:len(codes) - window + 1]
    for step in range(1, window):
        windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * (codes.max() + 1) + codes[step:len(codes) - window + 1 + step]
    _, place, found = np.unique(windows, return_inverse=True, return_counts=True)
    again = found[place] > 1
    covered = np.zeros(len(codes), bool)
    for step in range(window):
        covered[step:len(codes) - window + 1 + step] |= again
    return int(covered.sum())


def text_counts(text: Column) -> Column:
    """A struct of :data:`COUNTS`; a null text has none of anything."""
    @F.arrow_udf("struct<" + ", ".join(f"{name}: bigint" for name in COUNTS) + ">")
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([count_text(row.as_py() or "") for row in texts], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], list(COUNTS))

    return counts(text)


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.measure] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(MEASURES[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


def covers(rule: list[Condition], table: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def grow(table: dict[str, np.ndarray], bad: np.ndarray, most: int) -> list[Condition]:
    """Add the condition with the largest information gain until none is left
    to gain or no good text is covered."""
    rule: list[Condition] = []
    while len(rule) < most:
        inside = covers(rule, table)
        if not (inside & ~bad).any() or not (inside & bad).any():
            break
        before, best, chosen = np.log2(bad[inside].mean()), 0.0, None
        for measure, values in table.items():
            levels = np.unique(np.quantile(values[inside], np.linspace(0, 1, 101)))
            for threshold in (levels[1:] + levels[:-1]) / 2:
                high = inside & (values > threshold)
                for above, part in ((True, high), (False, inside & ~high)):
                    hits = (part & bad).sum()
                    gain = hits * (np.log2(hits / part.sum()) - before) if hits else 0
                    if gain > best + 1e-9:
                        best, chosen = gain, Condition(measure, above, float(f"{threshold:.6g}"))
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def prune(rule: list[Condition], table: dict[str, np.ndarray], bad: np.ndarray) -> list[Condition]:
    """Keep the leading conditions that do best on texts the rule hasn't seen."""
    def worth(size: int) -> float:
        covered = covers(rule[:size], table)
        return ((covered & bad).sum() - (covered & ~bad).sum()) / max(covered.sum(), 1)

    return rule[:max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]


def learn(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.95, support: int = 4,
          conditions: int = 4, seed: int = 5) -> list[list[Condition]]:
    """An ordered list of rules for bad texts.  Learning ends when the next
    rule would cover fewer than ``support`` bad texts or be right about less
    than ``precision`` of those it covers."""
    rules: list[list[Condition]] = []
    rng = np.random.default_rng(seed)
    while bad.sum() >= support:
        growing = rng.random(len(bad)) < 2 / 3
        part = lambda chosen: {measure: values[chosen] for measure, values in table.items()}
        rule = grow(part(growing), bad[growing], conditions)
        if not rule:
            break
        rule = prune(rule, part(~growing), bad[~growing])
        covered = covers(rule, table)
        if (covered & bad).sum() < support or bad[covered].mean() < precision:
            break
        rules.append(rule)
        table, bad = {measure: values[~covered] for measure, values in table.items()}, bad[~covered]
    return rules


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", good: str = "quality",
          most: int = 20_000) -> list[list[Condition]]:
    """Learn rules from up to ``most`` labelled documents.

    ``labels`` holds ``key`` and ``good``, 1 or 0; nulls are ignored.  The
    bound keeps the broadcast keys and the few numbers per text that reach the
    caller small at any corpus size.  Without labels there are no rules.
    """
    known = sample_labels(labels.where(F.col(good).isNotNull()), key, most)
    known = known.select(F.col(key).alias("known_key"), (F.col(good) == 0).alias("bad"))
    rows = (docs.select(F.col(key).alias("doc_key"), F.col(text).alias("doc_text"))
            .join(F.broadcast(known), F.col("doc_key") == F.col("known_key"))
            .select("doc_key", "bad", text_counts(F.col("doc_text")).alias("counts")).select("doc_key", "bad", "counts.*")
            .select("doc_key", "bad", *(F.expr(sql).alias(name) for name, sql in MEASURES.items()))
            .toArrow().sort_by("doc_key"))
    return learn({name: rows[name].to_numpy() for name in MEASURES}, rows["bad"].to_numpy(zero_copy_only=False))


def judge(docs: DataFrame, rules: list[list[Condition]], text: str = "text", out: str = "rules",
          fewest_words: int = 50, most_repeated: float = 0.5) -> DataFrame:
    """Add the struct ``out``: the :data:`COUNTS`, ``base_failed``, ``kept``,
    and ``rule``, the first learned rule that rejects the text.

    Texts under ``fewest_words`` or with more than ``most_repeated`` of their
    words in repeated windows fail at once, null and empty texts among them.
    Every row stays with its columns; one named ``out`` is replaced.
    """
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        matches = F.lit(True)
        for condition in rule:
            matches = matches & condition.column()
        verdict = F.when(matches, " and ".join(map(str, rule))).otherwise(verdict)
    failed = (F.col("n_words") < fewest_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    kept_columns = F.struct(*(F.col(name) for name in docs.columns if name != out))
    counted = docs.select(kept_columns.alias("row"), text_counts(F.col(text)).alias("counts")).select("row", "counts.*")
    judged = counted.withColumn("base_failed", failed).withColumn("rule", F.when(~failed, verdict))
    return judged.select("row.*", F.struct(*COUNTS, "base_failed", (~failed & F.col("rule").isNull()).alias("kept"),
                                           "rule").alias(out))
