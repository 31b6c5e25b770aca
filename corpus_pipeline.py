"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept.  :func:`run`
stores them in between, so a lost executor costs at most one stage's work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, quality_classifier, quality_rules, simhash
from ledgerflow.llm.components import stored
from ledgerflow.llm.queries import LEAST_ODDS, grades, table
from ledgerflow.session import new_run_dir


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def follow_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned rules reject.  Null and empty texts have
    too few words and go."""
    rules, out = quality_rules.train(docs, table(spark, sf_dir, "labels")), free_name(docs, "rules")
    return quality_rules.judge(docs, rules, out=out).where(f"{out}.kept").select(docs.columns)


def select_by_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose flaws make a good grade much less likely.  Null and
    empty texts show no flaw and stay."""
    model, out = quality_classifier.train(docs, grades(table(spark, sf_dir, "labels"))), free_name(docs, "rating")
    return (quality_classifier.grade_texts(docs, model, out=out)
            .where(f"{out}.relative_odds >= {LEAST_ODDS}").select(docs.columns))


def numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and the name of that
    column: ids may be missing or repeated.  Stored, as another run could
    number rows otherwise."""
    row = free_name(docs, "row")
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), new_run_dir(spark, "numbered")), row


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest
    id, and of several rows with that id one.  Null and empty texts are copies
    of each other."""
    rows, row = numbered(spark, docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "text"), key="place")
    groups = groups.select(F.col("place.row").alias(row), F.col("component_id.row").alias("component_id"))
    return simhash.keep_first(rows, groups, key=row).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.  Null and empty texts stay."""
    rows, row = numbered(spark, docs)
    leaks = decontamination.find_passages(rows, table(spark, sf_dir, "benchmark"), key=row)
    return decontamination.without_leaks(rows, leaks, key=row).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids as ``token_ids``, which replaces a column
    of that name.  Null and empty texts have none."""
    return bpe.encode_texts(docs, bpe.tokenizer_json())


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", select_by_grade),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``.  The first one
    drops null and empty texts; an empty table gives an empty one."""
    folder = new_run_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/stage-{number}")
    return docs
