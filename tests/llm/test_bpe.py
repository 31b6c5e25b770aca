"""The encoder against the tokenizers library, which defines the right ids."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe

# Texts made up to hit word splitting, byte pairs and special tokens.
TEXTS = ["", " ", "  \n\n ", "a\t b", "x\t\n b\n\n c", "à la <|endoftext|> mode", "it's  ok'll ¡'s", "é,'s x'", "<|endo",
         "ab<|endoftext|>cd \r\n\r\n e", "日本語 の テスト 123 4!!'s", "　　, x\xa0\xa0 y", "\x1c a\x85 b", "😀 😀",
         "the quick " * 5000, "x" * 20000, "qzxj" * 3000]


@pytest.fixture(scope="module")
def coder(spec):
    return bpe.ForcedBoundaryBpe(spec, cached_fragments=50)


@pytest.fixture(scope="module")
def library(spec):
    return Tokenizer.from_str(spec)


def check(coder, library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert coder.encode(text).tolist() == ids
    assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", TEXTS)
def test_equals_library(coder, library, text):
    check(coder, library, text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.sampled_from(list(" \n\tabst'.,;-!0195éßà\xa0　日ñ<|>")), max_size=40))
def test_equals_library_on_random_texts(coder, library, text):
    check(coder, library, text)


def test_broken_bytes_decode_like_the_library(coder, library):
    ids = [library.encode("é").ids[0], 160, 161, 50256]
    assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_known_words_are_not_merged_again(spec, library, monkeypatch):
    coder, merged = bpe.ForcedBoundaryBpe(spec), []
    merge = coder.merger.merge
    monkeypatch.setattr(coder.merger, "merge", lambda words: merged.extend(map(bytes, words)) or merge(words))
    for text, new in (("some words of interest", {b"some", b" words", b" of", b" interest"}),
                      ("some interest of others", {b" others"}), ("some words", set())):
        merged.clear()
        assert coder.encode(text).tolist() == library.encode(text).ids
        assert set(merged) == new


@pytest.mark.parametrize("together", [1, 3, 1 << 23])
def test_rows_decode_alike_in_groups_of_any_size(coder, library, monkeypatch, together):
    monkeypatch.setattr(bpe, "BLOCK_CHARS", together)
    # Ids made up to hold parts of characters: 160 and 161 are single bytes.
    rows = [[160], None, [], library.encode("é 日本 of").ids, [50256, 161], None]
    got = bpe.decoded_rows(pa.array(coder.token_bytes, pa.large_binary()), pa.array(rows, pa.list_(pa.int32())))
    assert got.to_pylist() == [library.decode(row or [], skip_special_tokens=False) for row in rows]


def test_columns_round_trip(spark, spec, library):
    rows = [(k, text, "kept", [0]) for k, text in enumerate([*TEXTS, None, TEXTS[5]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids array<int>")
    got = bpe.decode_ids(bpe.encode_texts(docs, spec), spec).orderBy("doc_id").collect()
    assert [row.decoded for row in got] == [row[1] or "" for row in rows]
    assert [row.token_ids for row in got] == [library.encode(row[1] or "").ids for row in rows]
    empty = bpe.decode_ids(bpe.encode_texts(docs.where(F.lit(False)), spec), spec)
    assert empty.count() == 0 and empty.columns == docs.columns
