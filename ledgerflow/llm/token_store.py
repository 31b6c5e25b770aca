"""Token ids in compact binary files with access to single documents.

Documents lie in ascending key order over numbered shards.  Each is a
zstandard frame of its own, so a short document is read alone; a dictionary
trained on serialized ids and shared by all of them makes up for the small
frames.  A shard is::

    "TOKENS01", SHA-256 of the dictionary, frames,
    index, length of the index (uint64), "TOKENS01"

The index is a zstandard-compressed Arrow table with one row per document:
key, offset and length of its frame, and its number of tokens.  Ids are
little-endian, two bytes each where the vocabulary allows it, else four.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.bpe import ForcedBoundaryBpe
from ledgerflow.llm.components import stored
from ledgerflow.llm.files import create, open_file

MAGIC = b"TOKENS01"
HEAD = len(MAGIC) + 32
TAIL = 8 + len(MAGIC)
DICTIONARY_BYTES = 64 << 10

#: Bytes of ids that one text adds to the sample for the dictionary.
SAMPLE_BYTES = 8 << 10


@dataclass
class TokenStore:
    """``shards`` lists each file with its first key, documents, tokens and
    the tokens before it."""

    folder: str
    dictionary: bytes
    width: int
    shards: DataFrame


def sample_ids(rows: DataFrame, spec: str, width: int, samples: int) -> list[bytes]:
    """The first serialized ids of up to ``samples`` texts, chosen by a hash of
    the key and encoded by a Spark task: at most :data:`SAMPLE_BYTES` of each."""
    texts, place = rows.where("text <> ''"), F.xxhash64("key")
    last = texts.select(place.alias("place")).orderBy("place").limit(samples).agg(F.max("place")).first()[0]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ForcedBoundaryBpe(spec)
        for batch in batches:
            ids = [ids.astype(f"<u{width}").tobytes()[:SAMPLE_BYTES] for ids in coder.encode_all(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["ids"])

    chosen = texts.where(place <= F.lit(last)).select(F.substring("text", 1, 2 * SAMPLE_BYTES).alias("text")).limit(samples)
    return [bytes(row.ids) for row in chosen.mapInArrow(encode, "ids binary").collect()]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from serialized ids; too few for training are used as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES].ljust(8, b"\0")


def write_tokens(docs: DataFrame, spec: str, folder: str, key: str = "doc_id", text: str = "text",
                 end_id: int | None = 2, samples: int = 2_000) -> TokenStore:
    """Encode every whole text, add ``end_id``, and write the ids in key order.

    Null and empty texts hold the end id alone; rows with equal or null keys
    are all written, nulls first.  Other columns are not read.  The beginnings
    of ``samples`` documents train the dictionary: it decides how small the
    files get, never what they hold.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    coder = ForcedBoundaryBpe(spec)
    width = 2 if len(coder.token_bytes) <= 1 << 16 and (end_id or 0) < 1 << 16 else 4
    dictionary = train_dictionary(sample_ids(rows, spec, width, samples))
    key_type = pa.int64()
    end = [] if end_id is None else [end_id]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, file = ForcedBoundaryBpe(spec), None
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=3)
        packer = zstandard.ZstdCompressor(dict_data=shared)
        keys, sizes, counts = [], [], []
        for batch in batches:
            texts = (text.as_py() for text in batch["text"])
            for key, ids in zip(batch["key"].to_pylist(), coder.encode_all(texts)):
                if file is None:
                    name, file = create(folder, ".tokens")
                    file.write(MAGIC + hashlib.sha256(dictionary).digest())
                ids = np.append(ids, end).astype(f"<u{width}")
                frame = packer.compress(ids.tobytes())
                file.write(frame)
                keys.append(key)
                sizes.append(len(frame))
                counts.append(len(ids))
        if file is not None:
            offsets = HEAD + np.cumsum([0, *sizes[:-1]])
            index = pa.record_batch([pa.array(keys, key_type), pa.array(offsets), pa.array(sizes), pa.array(counts)],
                                    ["key", "offset", "size", "n_tokens"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(index)
            packed = sink.getvalue().to_pybytes()
            file.write(packed + len(packed).to_bytes(8, "little") + MAGIC)
            file.close()
            yield pa.RecordBatch.from_pylist([{"shard": name, "first_key": keys[0], "documents": len(keys),
                                               "tokens": sum(counts)}])

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    shards = stored(ordered.mapInArrow(write, "shard string, first_key bigint, documents bigint, tokens bigint"),
                    f"{folder}/shards")
    before = Window.orderBy(F.col("first_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("tokens_before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return TokenStore(folder, dictionary, width, shards)


def read_tokens(store: TokenStore, key: str = "doc_id") -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents
    before it), ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
    folder, dictionary, width = store.folder, store.dictionary, store.width

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            for shard in batch.to_pylist():
                with open_file(folder, shard["shard"]) as file:
                    index = read_index(file, dictionary)
                    starts = shard["tokens_before"] + np.cumsum(index["n_tokens"].to_numpy()) - index["n_tokens"].to_numpy()
                    file.seek(HEAD)
                    for at in range(0, len(index), 1000):
                        part = index.slice(at, 1000)
                        ids = [np.frombuffer(unpacker.decompress(file.read(size)), f"<u{width}").astype("<u4").tobytes()
                               for size in part["size"].to_pylist()]
                        yield pa.RecordBatch.from_arrays(
                            [part["key"].combine_chunks(), pa.array(starts[at:at + 1000]), part["n_tokens"].combine_chunks(),
                             pa.array(ids, pa.binary())], names=["key", "start", "n_tokens", "ids"])

    shards = store.shards.select("shard", "tokens_before")
    spread = shards.repartition(max(shards.count(), 1))
    return (spread.mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids binary")
            .withColumnRenamed("key", key))


def read_index(file: pa.NativeFile, dictionary: bytes) -> pa.Table:
    """A shard's index, after checking that it belongs to the dictionary."""
    if file.read(HEAD) != MAGIC + hashlib.sha256(dictionary).digest():
        raise ValueError("the shard was written with another dictionary")
    file.seek(file.size() - TAIL)
    length = int.from_bytes(file.read(8), "little")
    file.seek(file.size() - TAIL - length)
    return pa.ipc.open_stream(file.read(length)).read_all()


def read_document(store: TokenStore, shard: str, key: int) -> list[int]:
    """The ids of one document, read without the rest of its shard."""
    with open_file(store.folder, shard) as file:
        row = next(row for row in read_index(file, store.dictionary).to_pylist() if row["key"] == key)
        file.seek(row["offset"])
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(store.dictionary))
        return np.frombuffer(unpacker.decompress(file.read(row["size"])), f"<u{store.width}").tolist()
