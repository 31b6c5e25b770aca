"""Stages of the corpus pipeline on made-up documents."""

import os
import random

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from test_quality import made_rows


@pytest.mark.parametrize("labelled", ["none", "unknown documents", "few", "mostly bad"])
def test_clean_documents_pass_the_grade_stage(spark, tmp_path, labelled):
    rows = [(k, text if grade else f"{text} ## buy || now", grade) for k, text, grade, _ in made_rows()]
    chosen = {"none": [], "unknown documents": [(-1, 1, 0)],
              "few": [(k, int(grade > 0), int(grade == 1)) for k, _, grade in rows[:12]],
              "mostly bad": [(k, int(grade > 0), int(grade == 1)) for k, _, grade in rows[:600] if grade < 2 or k % 30 == 2]}
    labels = spark.createDataFrame(chosen[labelled], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    kept = {row.doc_id for row in corpus_pipeline.select_by_grade(spark, docs, str(tmp_path)).collect()}
    assert sum(k in kept for k in range(2, 900, 3)) >= 0.95 * 300
    if labelled == "mostly bad":
        assert sum(k in kept for k in range(0, 900, 3)) <= 0.05 * 300


def test_missing_and_repeated_ids(spark, tmp_path):
    first, second, third, item = (" ".join(f"{letter}{k}" for k in range(40)) for letter in "abcd")
    rows = [(7, first), (3, first), (3, first), (None, first), (None, second), (None, second), (5, third), (5, item), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert single.columns == docs.columns
    assert sorted(map(tuple, single.collect()), key=str) == sorted([(3, first), (None, second), (5, third), (5, item)], key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(rows[:7], key=str)


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    """Made-up documents with columns named like those that stages add."""
    names = ["row", "Row_", "rules", "rating", "edits", "component_id", "item_id", "token_ids_"]
    text = " ".join(f"plain{k}" for k in range(80))
    docs = spark.createDataFrame([(1, text, *names), (2, text + " end", *names), (3, None, *names), (4, "", *names)],
                                 ", ".join(["doc_id long, text string", *(f"{name} string" for name in names)]))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "no such passage here")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, str(tmp_path)).collect()
        assert all(list(row)[2:2 + len(names)] == names for row in rows)
        ids = {row.doc_id for row in rows}
        # Texts without words are too short for the rules, and copies of each other.
        assert ids & {3, 4} == {"quality rules": set(), "near duplicates": {3}}.get(name, {3, 4}), name


def test_all_stages(spark, tmp_path, spec):
    rng = random.Random(6)
    texts = [" ".join(f"word{rng.randrange(5000)}" for _ in range(90)) for _ in range(30)]
    item = " ".join(texts[3].split()[20:60])
    docs = spark.createDataFrame([*enumerate(texts), (40, texts[0]), (41, None), (42, "too short")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ready = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert ready.keys() == set(range(30)) - {3}
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert all(row.token_ids == tokenizer.encode(row.text, add_special_tokens=False).ids for row in ready.values())
    assert all(row.text == texts[k] for k, row in ready.items())


def test_an_empty_table_stays_empty(spark, tmp_path):
    for name, columns in [("documents", "doc_id long, text string"), ("labels", "doc_id long, quality int, toxic int"),
                          ("benchmark", "item_id long, text string")]:
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
