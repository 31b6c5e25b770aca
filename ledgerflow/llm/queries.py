"""The operators over the tables of a text corpus: ``documents``, ``labels``,
``benchmark`` and ``pages``.  Each function takes a session and the folder
that holds the tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import bpe, decontamination, languages, licenses, quality_classifier, quality_rules, simhash
from ledgerflow.llm import token_counts, token_store, warc
from ledgerflow.session import new_run_dir

#: A document is selected when its odds of a good grade are at least this share
#: of those of a text without known flaws.
LEAST_ODDS = 0.1

#: The pages carry no capture time; their archives say when the table was made.
PAGES_CAPTURED = datetime(2024, 1, 1)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def grades(labels: DataFrame) -> DataFrame:
    """Grade 0 for low quality, 1 for well-written toxic text, 2 for good text."""
    return labels.where("quality is not null").selectExpr(
        "doc_id", "case when quality = 0 then 0 when toxic = 1 then 1 else 2 end as grade")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and the text."""
    spec = bpe.tokenizer_json()
    coded = bpe.decode_ids(bpe.encode_texts(table(spark, base_dir, "documents").select("doc_id", "text"), spec), spec)
    return coded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def leaked_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or edited."""
    return decontamination.find_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and group of near copies."""
    groups = simhash.near_duplicates(table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def rated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's expected grade, its chance of the best grade, and
    whether its flaws leave it selected."""
    docs = table(spark, base_dir, "documents")
    model = quality_classifier.train(docs, grades(table(spark, base_dir, "labels")))
    rated = quality_classifier.grade_texts(docs.select("doc_id", "text"), model)
    return rated.select("doc_id", F.col("rating.expected").alias("expected_grade"),
                        F.col("rating.reaches")[1].alias("good_chance"),
                        (F.col("rating.relative_odds") >= LEAST_ODDS).alias("kept"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and list what the archives hold."""
    folder = new_run_dir(spark, "archives")
    index = warc.write_archives(table(spark, base_dir, "pages"), folder, PAGES_CAPTURED)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                                    "url")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licenses.find_licenses(table(spark, base_dir, "documents"))


def token_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Corpus totals for every context limit."""
    return token_counts.context_limits(table(spark, base_dir, "documents"), bpe.tokenizer_json())


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's counts and the verdict of the learned rules."""
    docs = table(spark, base_dir, "documents")
    rules = quality_rules.train(docs, table(spark, base_dir, "labels"))
    return quality_rules.judge(docs.select("doc_id", "text"), rules).select("doc_id", "rules.*")


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token files, and describe each one read back."""
    store = token_store.write_tokens(table(spark, base_dir, "documents"), bpe.tokenizer_json(),
                                     new_run_dir(spark, "tokens"))
    return token_store.read_tokens(store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def identified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document.  A quarter of them, ``held_out``, never
    serves as a sample, which tells how good the answers are."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, base_dir, "documents").withColumn("held_out", held_out)
    dictionaries = languages.train(docs.where("held_out is distinct from true"))
    found = docs.select("doc_id", "held_out", languages.language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit("und")).alias("lang_pred"), "found.score", "found.certain")
