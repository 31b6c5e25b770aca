"""Learned rules and the quality score on made-up labelled texts."""

import random

from pyspark.sql import functions as F

from ledgerflow.llm import quality_classifier, quality_rules


def test_counts():
    text = "a b c d\na b c x\n\nA $$ |\na b c d\n \n \n"
    assert quality_rules.count_text(text) == (15, 16, 3, 1, 11, 1, 8)
    assert quality_rules.count_text("") == (0,) * 7
    assert quality_rules.count_text("a a a a")[4] == 4 and quality_rules.count_text("a a a")[4] == 0


def made_rows():
    rng = random.Random(5)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("nta", "rel", "sto", "mi")]
    rows = []
    for k in range(900):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 200))]
        grade = k % 3
        if grade == 0:
            words = [word + "$$" for word in words]
        if grade == 1:
            words[rng.randrange(len(words))] = rng.choice(["nasty", "awful"])
        rows.append((k, " ".join(words), grade, int(grade > 0)))
    return rows


def test_rules_and_score_hold_on_other_texts(spark):
    table = spark.createDataFrame(made_rows(), "doc_id long, text string, grade int, quality int")
    known, new = table.where("doc_id < 600"), table.where("doc_id >= 600")
    docs = new.select("doc_id", "text", F.lit(1).alias("n_words"), F.lit(1).alias("rule")).unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (None, "few words")], "doc_id long, text string"), allowMissingColumns=True)
    rules = quality_rules.train(known, known.select("doc_id", "quality"))
    judged = quality_rules.judge(docs, rules)
    assert rules and judged.columns == [*docs.columns, "rules"]
    verdict = {row.doc_id: row.rules.kept for row in judged.collect()}
    assert all(verdict[k] == (k >= 0 and k % 3 > 0) for k in verdict if k is not None) and verdict[None] is False
    model = quality_classifier.train(known, known.select("doc_id", "grade"))
    assert (sorted(model.thresholds) == model.thresholds).all()
    rated = {row.doc_id: row.rating for row in quality_classifier.grade_texts(docs, model).collect()}
    right = [(rated[k].reaches[1] >= 0.4) == (k % 3 == 2) for k in range(600, 900)]
    assert sum(right) >= 0.95 * len(right)
    assert len(rated) == 303


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "word " * 60)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int, grade int")
    assert quality_rules.train(docs, none) == []
    model = quality_classifier.train(docs, none)
    assert quality_classifier.grade_texts(docs, model).count() == 1
