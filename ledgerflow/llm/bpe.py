"""Byte-level BPE encoding and decoding with forced-boundary splitting.

Merging can never join two neighbouring bytes that stand side by side in no
vocabulary token.  Wherever such a pair occurs, a token boundary is certain,
so the text may be cut there and each fragment encoded on its own.  Almost
every word start is such a place, so fragments repeat all over a corpus:
a task encodes the different ones, keeps their ids for the texts to come, and
puts the ids together again.

The tokens equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The vocabulary used when a caller names none.
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

#: How byte-level BPE splits a text into words before it merges bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: ASCII letters, and the byte that begins À to ÿ in UTF-8 (× and ÷ among them are no letters).
PLAIN_LETTER = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 0xC3])

#: Words of so many bytes are merged in parts.
LONG_WORD = 32


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's content; ``path`` defaults to
    :data:`DEFAULT_TOKENIZER` in the folder named by ``TOKENIZER_DIR``.
    Read once by the caller, it travels to the executors with the function."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable Latin-1 characters are themselves, the other bytes follow from
    code point 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(others)}


#: Characters that are encoded together, or ids that are decoded together.
BLOCK_CHARS = 1 << 23


class Memo(dict):
    """Values worked out by ``make`` when first asked for."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class WordMerger:
    """Merges many short words at once, each by the lowest ranked pair it has
    left, the first one of equal pairs."""

    def __init__(self, vocab: dict[str, int], merges: list, alphabet: dict[str, int]):
        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
        self.size = max(vocab.values(), default=0) + 2
        self.none = len(pairs)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs] + [self.size ** 2],
                        np.min_scalar_type(self.size ** 2))
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]
        self.product = np.array([vocab[a + b] for a, b in pairs] + [0], np.uint32)
        self.first = np.zeros(256, np.uint32)
        for letter, byte in alphabet.items():
            self.first[byte] = vocab.get(letter, self.size - 1)
        self.byte_ranks = self.ranks(self.first[:, None], self.first[None, :]).astype(np.int32).reshape(-1)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left.astype(self.keys.dtype) * self.keys.dtype.type(self.size) + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.rank[at], self.none)

    def merge(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For words of one length, given as a row of bytes each: the numbers
        of words that end up with as many tokens, and those tokens."""
        tokens, numbers = self.first[words], np.arange(len(words))
        ranks = self.byte_ranks[words[:, :-1].astype(np.uint16) << 8 | words[:, 1:]]
        while ranks.size:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ranks)), at]
            done = best == self.none
            yield numbers[done], tokens[done]
            numbers, tokens, ranks, at, best = (part[~done] for part in (numbers, tokens, ranks, at, best))
            # The product takes the place of its pair; what follows moves up by one.
            places = np.arange(tokens.shape[1] - 1)
            tokens = np.where(places <= at[:, None], tokens[:, :-1], tokens[:, 1:])
            tokens[np.arange(len(at)), at] = self.product[best]
            ranks = np.where(places[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.ranks(tokens[near, side[near]], tokens[near, side[near] + 1])
        yield numbers, tokens


def binaries(sizes: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """``data`` as values of so many bytes each."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def contents(values: pa.LargeBinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values as numbers of one kind, and where each value
    begins and the last one ends among them."""
    data = np.frombuffer(values.buffers()[2] or b"", kind)
    return data, np.frombuffer(values.buffers()[1], np.int64, len(values) + 1) // data.itemsize


class KnownWords:
    """Words and their ids, searched for many words at once."""

    def __init__(self):
        self.words = self.ids = pa.array([], pa.large_binary())

    def add(self, words: pa.LargeBinaryArray, ids: pa.LargeBinaryArray) -> None:
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, ids])

    def places(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The place of each word, -1 for an unknown one."""
        return np.array(pa.compute.index_in(words, self.words).fill_null(-1), np.int64)


class ForcedBoundaryBpe:
    """Encoder and decoder of one byte-level BPE vocabulary.

    ``cached_fragments`` bounds the memory for fragments already encoded, plain
    words and others each; a
    full cache is emptied and filled again, which changes no result.
    """

    def __init__(self, spec: str, cached_fragments: int = 600_000):
        from tokenizers import Tokenizer

        parts = json.loads(spec)
        added = parts.get("added_tokens", [])
        if (parts["model"]["type"] != "BPE" or (parts.get("pre_tokenizer") or {}).get("type") != "ByteLevel"
                or parts["pre_tokenizer"]["add_prefix_space"] or parts.get("normalizer")
                or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.added = {token["content"].encode(): array("I", [token["id"]]).tobytes() for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self.alphabet = byte_alphabet()
        self.token_bytes = self._token_bytes(parts["model"]["vocab"], added)
        self.forced = self._forced_pairs()
        self.between_words = self._word_cuts().reshape(-1)
        self.letters = str.maketrans({chr(byte): c for c, byte in self.alphabet.items()})
        self.model = self.library.model
        self.cached_fragments = cached_fragments
        self.fragments = Memo(self._encode_fragment)
        self.known = KnownWords()
        plain = not any(parts["model"].get(name) for name in ("ignore_merges", "dropout", "continuing_subword_prefix",
                                                              "end_of_word_suffix"))
        self.merger = WordMerger(parts["model"]["vocab"], parts["model"]["merges"], self.alphabet) if plain else None

    def _token_bytes(self, vocab: dict[str, int], added: list[dict]) -> list[bytes]:
        table = [b""] * (1 + max([*vocab.values(), *(token["id"] for token in added)]))
        for token, number in vocab.items():
            if all(c in self.alphabet for c in token):
                table[number] = bytes(self.alphabet[c] for c in token)
        for token in added:
            table[token["id"]] = token["content"].encode()
        return table

    def _forced_pairs(self) -> np.ndarray:
        """``[a, b]`` is true when no token holds byte a followed by byte b."""
        text = np.frombuffer(b"".join(self.token_bytes), np.uint8)
        ends = np.cumsum([len(token) for token in self.token_bytes])
        inside = np.ones(max(len(text) - 1, 0), bool)
        inside[ends[(ends > 0) & (ends < len(text))] - 1] = False
        forced = np.ones((256, 256), bool)
        forced[text[:-1][inside], text[1:][inside]] = False
        return forced

    def _word_cuts(self) -> np.ndarray:
        """The forced pairs at which a cut also leaves the splitting into
        words as it is: before a space or line end, and before a punctuation
        mark that follows a visible ASCII character.  An apostrophe may begin
        a contraction, so there a letter or digit has to stand before it."""
        cuts = np.zeros((256, 256), bool)
        cuts[:, list(b" \n")] = True
        marks = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
        cuts[0x21:0x7F, marks] = True
        cuts[[c for c in range(256) if not (c < 0x80 and chr(c).isalnum())], ord("'")] = False
        return cuts & self.forced

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as ``uint32``."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text in turn.  Texts are taken in blocks: each
        different fragment of a block is encoded once, short words all at the
        same time."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size > BLOCK_CHARS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[np.ndarray]:
        data = [text.encode() for text in texts]
        begins = np.cumsum([0, *map(len, data)])
        codes = np.frombuffer(b"".join(data), np.uint8)
        cut = np.ones(len(codes) + 1, bool)
        cut[1:-1] = self.between_words[codes[:-1].astype(np.uint16) << 8 | codes[1:]]
        cut[begins] = True
        for begin, text in zip(begins.tolist(), data):
            if any(token in text for token in self.added):
                for a, b in (found.span() for found in self.added_pattern.finditer(text)):
                    cut[begin + a + 1:begin + b] = False
                    cut[[begin + a, begin + b]] = True
        cuts = np.flatnonzero(cut)
        fragments = binaries(np.diff(cuts), codes).dictionary_encode()
        ids, places = self._encode_fragments(fragments.dictionary)
        ids, starts = contents(ids.take(pa.array(places[fragments.indices.to_numpy()])), np.uint32)
        bounds = starts[np.searchsorted(cuts, begins)]
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b]

    def _encode_fragments(self, fragments: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """An array of ids, and each fragment's place in it."""
        plain = self._plain_words(*contents(fragments, np.uint8))
        words, others = np.flatnonzero(plain), np.flatnonzero(~plain)
        places = np.zeros(len(fragments), np.int64)
        ids, places[words] = self._encode_words(fragments.take(pa.array(words)))
        if len(self.fragments) > self.cached_fragments:
            self.fragments.clear()
        rest = [self.fragments[part] for part in fragments.take(pa.array(others)).to_pylist()]
        places[others] = len(ids) + np.arange(len(others))
        return pa.concat_arrays([ids, pa.array(rest, pa.large_binary())]), places

    def _encode_words(self, words: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
        """The same for plain words.  Those of earlier blocks are known."""
        if len(self.known.words) > self.cached_fragments:
            self.known = KnownWords()
        # A search reads all known words, which a few new ones are not worth.
        known = self.known if len(words) * 16 > len(self.known.words) else KnownWords()
        places = known.places(words)
        new = np.flatnonzero(places < 0)
        if len(new):
            order, ids = self._merge_words(words.take(pa.array(new)))
            places[new[order]] = len(known.words) + np.arange(len(new))
            known.add(words.take(pa.array(new[order])), ids)
        return known.ids, places

    def _merge_words(self, words: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """The numbers of the words in another order, and the ids in that order."""
        data, begin = contents(words, np.uint8)
        size = np.diff(begin)
        order, sizes, ids = [], [], []
        for length in np.unique(size):
            alike = np.flatnonzero(size == length)
            for part, tokens in self.merger.merge(data[begin[alike][:, None] + np.arange(length)]):
                order.append(alike[part])
                sizes.append(np.full(len(part), 4 * tokens.shape[1]))
                ids.append(tokens.ravel())
        return np.concatenate(order), binaries(np.concatenate(sizes), np.concatenate(ids))

    def _plain_words(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Which fragments are one short word of Latin letters, perhaps after
        a space: :data:`WORDS` leaves those whole."""
        begin, size = bounds[:-1], np.diff(bounds)
        if self.merger is None or not len(data):
            return np.zeros(len(size), bool)
        lead = np.concatenate([[0], data[:-1]]) == 0xC3
        letter = PLAIN_LETTER[data] | lead & (data != 0x97) & (data != 0xB7)
        letter[begin[(data[begin] == 0x20) & (size > 1)]] = True
        return np.logical_and.reduceat(letter, begin) & (size < LONG_WORD)

    def _encode_fragment(self, fragment: bytes) -> bytes:
        if fragment in self.added:
            return self.added[fragment]
        ids = array("I")
        for word in map(str.encode, WORDS.findall(fragment.decode())):
            for part in self._parts(word):
                letters = part.decode("latin-1").translate(self.letters)
                ids.extend([token.id for token in self.model.tokenize(letters)])
        return ids.tobytes()

    def _parts(self, word: bytes) -> list[bytes]:
        """A long word cut at all its forced pairs, so that merging an
        unbroken run of any length stays cheap; short words stay whole."""
        if len(word) < LONG_WORD:
            return [word]
        codes = np.frombuffer(word, np.uint8)
        cuts = [0, *(np.flatnonzero(self.forced[codes[:-1], codes[1:]]) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; bytes that are not UTF-8
        become replacement characters."""
        return decoded(self.token_bytes, ids)


def decoded(token_bytes: list[bytes], ids: list[int]) -> str:
    return b"".join(map(token_bytes.__getitem__, ids)).decode("utf-8", errors="replace")


def decoded_rows(token_bytes: pa.LargeBinaryArray, rows: pa.ListArray) -> pa.StringArray:
    """:func:`decoded` for each row of ids; a null row has none."""
    sizes = pa.compute.list_value_length(rows).fill_null(0).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    ids, texts = rows.flatten(), [pa.array([], pa.string())]
    # Rows are taken in groups, as a gathered token needs more room than its id.
    cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK_CHARS)) + 1).tolist(), len(rows)]
    for a, b in zip(cuts, cuts[1:]):
        begin = ends[a] - sizes[a] if a < b else 0
        data, starts = contents(token_bytes.take(ids[begin:ends[b - 1] if a < b else 0]), np.uint8)
        text = binaries(np.diff(starts[np.concatenate([[0], ends[a:b] - begin])]), data)
        try:
            texts.append(text.cast(pa.string()))
        except pa.ArrowInvalid:
            texts.append(pa.array([value.decode("utf-8", errors="replace") for value in text.to_pylist()], pa.string()))
    return pa.concat_arrays(texts)


def token_ids(text: Column, spec: str) -> Column:
    """``array<int>`` of the whole text's token ids; null counts as empty."""
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = ForcedBoundaryBpe(spec)
        for batch in batches:
            rows = list(coder.encode_all(text.as_py() or "" for text in batch))
            offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows])]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint32), *rows]).view(np.int32)
            # A batch of long texts has large arrays; the next one needs their room.
            del rows
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            del flat
            pa.default_memory_pool().release_unused()

    return encode(text)


def token_text(ids: Column, spec: str) -> Column:
    """The text that an array of token ids stands for; null counts as empty."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Decoding needs one table of the coder, which holds several.
        token_bytes = pa.array(ForcedBoundaryBpe(spec).token_bytes, pa.large_binary())
        for batch in batches:
            yield decoded_rows(token_bytes, batch)
            pa.default_memory_pool().release_unused()

    return decode(ids)


def encode_texts(docs: DataFrame, spec: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` with each text's token ids.

    Every row stays, repeated rows included, with all its columns; a column
    that already has the name ``ids`` is replaced.  A null or empty text has
    no ids.  No shuffle: each task encodes the rows it reads.
    """
    return docs.withColumn(ids, token_ids(F.col(text), spec))


def decode_ids(encoded: DataFrame, spec: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text that ``ids`` stand for, under the
    same rules as :func:`encode_texts`."""
    return encoded.withColumn(text, token_text(F.col(ids), spec))
