"""A graded quality score for texts: ordinal cumulative-link regression.

Raters give a text one of a few ordered grades.  One weight per hashed text
feature gives the text a score, and ordered thresholds on that score separate
the grades: ``P(grade <= k) = sigmoid(threshold[k] - score)``.  All grades
share the weights, so each rating teaches all of them.  From the same numbers
come the expected grade, for ranking, and the probability of reaching a
wanted grade, for selection.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18

#: Letters at a word's start that stand for its stem.
STEM = 4

WORD = re.compile(r"[^\W_]+")
MARKS = re.compile(r"[^\w\s]+")


def text_features(text: str) -> np.ndarray:
    """The distinct hashed words, word stems and runs of marks of a whole text."""
    spoken = WORD.findall(text.lower())
    words = set(spoken)
    stems = {word[:STEM] + "-" for word in words if len(word) > STEM}
    repeats = {f"repeats {10 * len(spoken) // len(words) // 10}"} if words else set()
    hashed = [zlib.crc32(feature.encode()) for feature in words | stems | repeats | set(MARKS.findall(text))]
    return np.unique(np.array(hashed, np.uint32) % FEATURES).astype(np.int32)


@dataclass
class OrdinalModel:
    """``weights`` by feature and the ordered ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[row].sum() for row in rows], float)

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """By score and threshold, the probability of a grade up to it."""
        return sigmoid(self.thresholds[None, :] - scores[:, None])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def gradients(thresholds: np.ndarray, scores: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How the likelihood of the grades rises with each score, and on average with each threshold."""
    cumulative = np.zeros((len(scores), len(thresholds) + 2))
    cumulative[:, 1:-1] = sigmoid(thresholds[None, :] - scores[:, None])
    cumulative[:, -1] = 1
    at = np.arange(len(scores))
    low, high = cumulative[at, grades], cumulative[at, grades + 1]
    chance = np.maximum(high - low, 0.05)
    moves = (np.bincount(grades + 1, high * (1 - high) / chance, len(thresholds) + 2)
             - np.bincount(grades, low * (1 - low) / chance, len(thresholds) + 2))
    return low + high - 1, moves[1:-1] / len(scores)


def fit(rows: list[np.ndarray], grades: np.ndarray, n_grades: int, epochs: int = 12, rate: float = 0.3,
        share: float = 0.3, batch: int = 64, seed: int = 7) -> OrdinalModel:
    """Penalised maximum likelihood by follow-the-leader gradient steps.

    Weights only deduct, so a long text earns nothing by its length.  A
    feature keeps the weight zero until its gradients add up to more than a
    bound that grows with the rows: the many words that say nothing about the
    grade don't blur the few that do.  Each step hears a random ``share`` of a
    text's features, so one telling word counts as much alone as among
    others.  The same rows give the same model.
    """
    evidence = 3 + 0.004 * len(rows)
    weights, total, seen = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES)
    known_in = np.bincount(np.concatenate([np.empty(0, np.int32), *rows]), minlength=FEATURES)
    rarity = np.log((len(rows) + 1) / (known_in + 1)) / 2
    shares = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (len(grades) + n_grades)
    thresholds = np.log(shares / (1 - shares))
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            part = order[start:start + batch]
            owner = np.repeat(np.arange(len(part)), [len(rows[k]) for k in part])
            heard = rng.random(len(owner)) < share
            owner, features = owner[heard], np.concatenate([rows[k] for k in part])[heard]
            score = np.bincount(owner, weights[features] * rarity[features], len(part))
            slopes, moves = gradients(thresholds, score, grades[part])
            used, place = np.unique(features, return_inverse=True)
            slope = np.bincount(place, slopes[owner] * rarity[features], len(used))
            before, seen[used] = np.sqrt(seen[used]), seen[used] + slope ** 2
            total[used] += slope + (np.sqrt(seen[used]) - before) / rate * weights[used]
            weights[used] = np.minimum(total[used] + evidence, 0) * rate / (1 + np.sqrt(seen[used]))
            thresholds = np.maximum.accumulate(thresholds + rate * moves)
    model = OrdinalModel((weights * rarity).astype(np.float32), thresholds)
    # The thresholds belong to texts heard in part; fit them again to whole ones.
    scores = model.scores(rows)
    for _ in range(500 if len(rows) else 0):
        model.thresholds = np.maximum.accumulate(model.thresholds + gradients(model.thresholds, scores, grades)[1])
    return model


def sample_labels(labels: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` labelled rows, chosen by a hash of the key."""
    return labels.where(F.col(key).isNotNull()).orderBy(F.xxhash64(key), key).limit(most)


def train(docs: DataFrame, grades: DataFrame, n_grades: int = 3, key: str = "doc_id", text: str = "text",
          grade: str = "grade", most: int = 12_000) -> OrdinalModel:
    """Fit the score on up to ``most`` rated documents.

    ``grades`` holds ``key`` and a grade from 0 to ``n_grades - 1``; other
    grades and nulls are ignored.  The bound keeps the broadcast keys and the
    hashed features that reach the caller small at any corpus size.  Without
    any rated document the model gives every text the same score.
    """
    rated = sample_labels(grades.where(F.col(grade).between(0, n_grades - 1)), key, most)
    rated = rated.select(F.col(key).alias("rated_key"), F.col(grade).cast("int").alias("rated_grade"))

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(row.as_py() or "") for row in texts], pa.list_(pa.int32()))

    rows = (docs.select(F.col(key).alias("doc_key"), F.col(text).alias("doc_text"))
            .join(F.broadcast(rated), F.col("doc_key") == F.col("rated_key"))
            .select("doc_key", "rated_grade", features("doc_text").alias("features")).toArrow().sort_by("doc_key"))
    return fit([row.values.to_numpy() for row in rows["features"]], rows["rated_grade"].to_numpy(), n_grades)


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text", out: str = "rating") -> DataFrame:
    """Add the struct ``out``: ``expected`` grade, ``reaches`` with the
    probability of at least grade 1, 2 and so on, and ``relative_odds``.

    The last are the odds of a good grade as a share of those of a text
    without known flaws, the same share for every grade.  Unlike ``reaches``
    they don't depend on how many of the rated texts were good, so they can
    be held against a fixed limit; a model without any rating gives 1.

    Every row stays with its columns; one named ``out`` is replaced.  A null
    or empty text shows no flaw and is rated like any text without one.
    """
    @F.arrow_udf("struct<expected: double, reaches: array<double>, relative_odds: double>")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = model.scores([text_features(row.as_py() or "") for row in batch])
            reaches = 1 - model.at_most(scores)
            yield pa.StructArray.from_arrays(
                [pa.array(reaches.sum(axis=1)), pa.array(list(reaches), pa.list_(pa.float64())), pa.array(np.exp(scores))],
                ["expected", "reaches", "relative_odds"])

    return docs.withColumn(out, rate(F.col(text)))
