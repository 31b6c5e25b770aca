"""Token totals against plain sums, and token files as a round trip."""

import random

from tokenizers import Tokenizer

from ledgerflow.llm.token_counts import at_limits, context_limits
from ledgerflow.llm.token_store import SAMPLE_BYTES, read_document, read_tokens, sample_ids, write_tokens
from ledgerflow.session import new_run_dir


def made_texts():
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["tokens", "are", "counted,", "once", "é"], k=rng.randrange(40))) for _ in range(200)]
    return texts + [None, "", texts[0], "long " * 4000]


def test_totals_for_every_limit(spark, spec):
    texts = made_texts()
    library = Tokenizer.from_str(spec)
    lengths = [len(library.encode(text or "").ids) for text in texts]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, documents int")
    table = context_limits(docs, spec).cache()
    rows = table.collect()
    assert sorted(row.context_limit for row in rows) == sorted(set(lengths))
    for row in rows:
        within = [n for n in lengths if n <= row.context_limit]
        assert (row.documents, row.documents_within, row.tokens_within) == (
            lengths.count(row.context_limit), len(within), sum(within))
        assert row.documents_cut == len(lengths) - len(within) and row.tokens_total == sum(lengths)
        assert row.tokens_truncated == sum(min(n, row.context_limit) for n in lengths)
        assert abs(row.share_within - len(within) / len(lengths)) < 1e-12
    for row in at_limits(table, [0, 7, 100, 10**6]).collect():
        assert row.tokens_truncated == sum(min(n, row.limit) for n in lengths)
        assert row.documents_cut == sum(n > row.limit for n in lengths)
    assert context_limits(docs.limit(0), spec).count() == 0


def test_files_hold_every_document_in_order(spark, spec):
    texts = made_texts()
    keys = random.Random(3).sample(range(-500, 5000), len(texts))
    rows = [*zip(keys, texts), (None, "no key"), (keys[5], texts[5])]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, key string").repartition(5)
    store = write_tokens(docs, spec, new_run_dir(spark, "test"))
    got = read_tokens(store).orderBy("start").collect()
    library, start = Tokenizer.from_str(spec), 0
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0))
    assert len(got) == len(rows)
    for row, (key, text) in zip(got, rows):
        ids = [*library.encode(text or "").ids, 2]
        assert (row.doc_id, row.start, row.n_tokens) == (key, start, len(ids))
        assert bytes(row.ids) == b"".join(number.to_bytes(4, "little") for number in ids)
        start += len(ids)
    shard = store.shards.first()
    text = dict(rows)[shard.first_key]
    assert read_document(store, shard.shard, shard.first_key) == [*library.encode(text or "").ids, 2]
    assert read_tokens(write_tokens(docs.limit(0), spec, new_run_dir(spark, "test"))).count() == 0


def test_long_texts_add_little_to_the_dictionary_sample(spark, spec):
    rows = spark.createDataFrame([(k, "long text " * 20_000) for k in range(8)] + [(None, "short"), (9, "")], "key long, text string")
    sample = sample_ids(rows, spec, 2, 5)
    assert len(sample) == 5 and max(map(len, sample)) <= SAMPLE_BYTES
    assert len(sample_ids(rows, spec, 2, 50)) == 9
