"""Languages of documents that gave no sample, and of odd ones."""

import pytest

from ledgerflow.llm import languages
from ledgerflow.llm.queries import identified_documents, table


@pytest.fixture(scope="module")
def samples():
    """A few made-up sentences for each language."""
    return {"en": b"the cat and the dog were in the house with the children. this is what they have said to them",
            "de": "die katze und der hund waren mit den kindern im haus. das ist es, was sie ihnen gesagt haben, für".encode()}


def test_held_out_documents(spark, sf001):
    found = identified_documents(spark, sf001)
    truth = table(spark, sf001, "documents").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    right = [row.lang_pred == row.lang for row in rows]
    assert len(rows) > 200 and sum(right) / len(rows) > 0.95
    # What is marked as certain is right more often.
    sure = [row.lang_pred == row.lang for row in rows if row.certain]
    assert len(sure) / len(rows) > 0.85 and sum(sure) / len(sure) > 0.97


def test_odd_rows(spark, samples):
    rows = [(1, None, "x"), (2, "", "x"), (3, "12 34 -- 56!", "x"), (None, "the dog is in the house", "x"),
            (4, "der hund ist im haus", "x"), (4, "der hund ist im haus", "x"), (5, "THE CHILDREN WERE WITH THEM " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = languages.identify_languages(docs, samples)
    assert sorted(((row.doc_id, row.lang) for row in found.collect()), key=str) == sorted(
        [(1, None), (2, None), (3, None), (None, "en"), (4, "de"), (4, "de"), (5, "en")], key=str)
    assert all(0 <= row.score <= 1 for row in found.collect())
    assert languages.identify_languages(docs.limit(0), samples).collect() == []


def test_close_languages_are_uncertain(samples):
    sizes = languages.LanguageSizes(samples | {"copy": samples["en"]})
    assert sizes.closest("the cat was in the house") == ("en", 0.0)
    assert languages.LanguageSizes(samples).closest("the cat and the dog were in the house")[1] > 0.5


def test_training_leaves_out_texts_without_language(spark):
    rows = [("en", "the the"), ("en", "the the"), (None, "le"), ("fr", None), ("fr", ""), ("de", "Der"), ("de", "die")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    trained = languages.train(docs)
    assert list(trained) == ["de", "en"] and trained["en"] == b"the the"
    assert sorted(trained["de"].split()) == [b"der", b"die"]
    assert languages.train(docs.limit(0)) == {}
    assert languages.LanguageSizes({}).closest("text") == (None, 0.0)
