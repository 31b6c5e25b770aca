"""The language of a text by how well samples of each language help to
compress it.

Every language has a zstandard dictionary of raw text.  A text is compressed
with each of them, and that which makes it smallest names its language.  When
another language comes close, the answer is marked as uncertain.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Samples for one dictionary, and characters of each when there are enough.
SAMPLES = 2048
SAMPLE_CHARS = 256

#: Whole texts are compressed in blocks of this size, so that a long text
#: doesn't become its own dictionary.
BLOCK_BYTES = 8192

#: An answer is uncertain when the next best language needs less than this
#: share more bytes.
NARROW = 0.03


def train(docs: DataFrame, text: str = "text", lang: str = "lang", samples: int = SAMPLES) -> dict[str, bytes]:
    """A dictionary for each language of ``docs``, the most frequent first.

    It holds passages of up to ``samples`` texts, chosen by a hash of the text;
    copies of a text count once.  Rows with a null language, or a null or empty
    text, are left out.  The driver holds ``samples * SAMPLE_CHARS`` characters
    of each language, however large the corpus is.
    """
    rows = docs.where(F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return {}
    def by_language(value):
        return F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, value(n))))[F.col("lang")]

    place = F.pmod(F.xxhash64("text"), F.lit(1 << 32))
    # Few texts give longer passages, so that all dictionaries are of about one size.
    chars = by_language(lambda n: samples * SAMPLE_CHARS // min(n, samples))
    first = F.pmod(place, F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    near = rows.select("lang", place.alias("place"), F.substr("text", first, chars).alias("passage"))
    # Twice as many as needed, as the hashes of few texts aren't spread evenly.
    near = near.where(F.col("place") < by_language(lambda n: 2.0 * samples / n * (1 << 32))).distinct()
    chosen = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "passage")))
    passages = {name: [] for name in sorted(counts, key=lambda name: (-counts[name], name))}
    for row in chosen.where(F.col("rank") <= samples).orderBy("lang", "rank").collect():
        passages[row.lang].append(row.passage.lower())
    return {name: "\n".join(texts).encode() for name, texts in passages.items()}


class LanguageSizes:
    """Compresses texts with the dictionary of each language."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.packers = {}
        for name, sample in dictionaries.items():
            known = zstandard.ZstdCompressionDict(sample.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            self.packers[name] = zstandard.ZstdCompressor(dict_data=known, write_content_size=False)

    def closest(self, text: str) -> tuple[str | None, float]:
        """The language and how sure it is, from 0 to 1; a half stands for a
        lead of :data:`NARROW`.  Ties go to the more frequent language."""
        if not self.packers or not any(map(str.isalpha, text)):
            return None, 0.0
        data = memoryview(text.lower().encode())
        blocks = [data[at:at + BLOCK_BYTES] for at in range(0, len(data), BLOCK_BYTES)]
        sizes = {name: sum(len(packer.compress(block)) for block in blocks) for name, packer in self.packers.items()}
        best = min(sizes, key=sizes.get)
        others = [size for name, size in sizes.items() if name != best]
        lead = min(others) / sizes[best] - 1 if others else 1.0
        return best, lead / (lead + NARROW)


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """``lang``, ``score`` from 0 to 1, and ``certain``, false when another
    language fits almost as well.  A text that is null or has no letter has a
    null language and the score 0."""
    sizes = []

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        if not sizes:
            sizes.append(LanguageSizes(dictionaries))
        names, scores = zip(*(sizes[0].closest(text.as_py() or "") for text in texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    found = identify(text)
    return F.transform(F.array(found), lambda f: F.struct(f["lang"].alias("lang"), f["score"].alias("score"),
                                                        (f["score"] >= 0.5).alias("certain")))[0]


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key`` and what :func:`language` says of
    the whole text.  Repeated rows and rows without a key come back as they
    came; other columns are not read.  There is no shuffle."""
    return (docs.select(F.col(key).alias("key"), language(F.col(text), dictionaries).alias("found"))
            .select(F.col("key").alias(key), "found.*"))
