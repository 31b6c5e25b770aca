"""Audit and container jobs over the order tables and the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import tag_terms as tag_terms_cols
from ledgerflow.operators import sequences as sq
from ledgerflow.sources.tables import read_table


def tag_terms(spark: SparkSession, base_dir: str, term: str = "the", prefix: str = "_") -> DataFrame:
    """Each document's text with ``prefix`` before every occurrence of ``term``."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tagged, matches = tag_terms_cols(F.col("text"), term, prefix)
    return docs.select("doc_id", tagged.alias("tagged"), matches.alias("matches"))


def leave_one_out_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product of an order's other distinct line numbers, per line number."""
    li = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return sq.leave_one_out_product(li, "l_orderkey", "l_linenumber")


def first_sequence_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest non-negative integer missing from each order's line numbers."""
    li = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return sq.first_gap(li, "l_orderkey", "l_linenumber").select(
        "l_orderkey", F.col("first_gap").cast("int"))


def missing_by_checksum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected minus actual sum of each order's distinct line numbers."""
    li = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_linenumber")
    return sq.missing_by_checksum(li, "l_orderkey", "l_linenumber")


def _container_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = read_table(spark, base_dir, "orders").select("o_orderkey")
    items = read_table(spark, base_dir, "lineitem").select("l_orderkey", "l_quantity")
    return sq.container_totals(orders, items, "o_orderkey", "l_orderkey", "l_quantity")


def container_weight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item count and total weight per order (line quantities as weights)."""
    return _container_totals(spark, base_dir)


def merge_containers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order, its items after every order's items were appended to its
    customer's first order."""
    owners = read_table(spark, base_dir, "orders").select("o_orderkey", "o_custkey")
    return sq.merge_into_first(_container_totals(spark, base_dir), owners, "o_orderkey",
                               "o_custkey")
