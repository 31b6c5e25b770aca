"""Laws that hold over the whole tables, and checks on the physical plans."""

import pytest
from pyspark.sql import functions as F

from ledgerflow.plans import merchant, options, tables, transactions
from ledgerflow.sources.tables import read_table


def test_outcome_law(spark, sf001):
    c = transactions.outcome_counts(spark, sf001).first()
    log = read_table(spark, sf001, "txn_log")
    assert c.consumed == log.select("partition", "offset").distinct().count()
    assert c.consumed == c.produced + c.dead_lettered + c.skipped
    assert c.produced > 0 and c.dead_lettered > 0 and c.skipped > 0
    prog = transactions.partition_progress(spark, sf001)
    assert prog.where(F.col("next_handled") < F.col("next_produced")).count() == 0


def test_routing_laws(spark, sf001):
    rows = read_table(spark, sf001, "merchant_event_log").count()
    routes = {r.route: r["count"] for r in merchant.branch_route(spark, sf001).groupBy("route").count().collect()}
    assert sum(routes.values()) == rows and set(routes) == {"valid", "dead_letter"}
    valid = routes["valid"]
    assert merchant.enrich_left(spark, sf001).count() == valid
    assert merchant.enrich_asof(spark, sf001).count() == valid
    assert merchant.dlq_marked(spark, sf001).count() == rows - valid


def test_rekeyed_merchants_share_a_partition(spark, sf001):
    df = merchant.rekey_by_merchant(spark, sf001, partitions=6)
    spread = (df.withColumn("p", F.spark_partition_id()).groupBy("key")
              .agg(F.count_distinct("p").alias("n")).where("n > 1"))
    assert spread.count() == 0
    pub = transactions.publish_keyed(spark, sf001, n=12)
    assert pub.groupBy("merchant_id").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(n):
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            return sorted(map(tuple, options.top_open_interest(spark, sf001).collect())), \
                sorted(map(tuple, tables.first_sequence_gap(spark, sf001).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert rows(3) == rows(17)


def test_scans_are_pruned(spark, sf001):
    plan = options.scored_contracts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(quote_date), IsNotNull(side), EqualTo(quote_date,2024-03-28)" in plan
    assert "LessThan(trade_date,2024-03-28)" in plan
    assert "ReadSchema: struct<symbol:string,trade_date:date,close:double>" in plan


@pytest.mark.parametrize("fn, scans", [(transactions.dedup_business_key, 1), (transactions.outcome_counts, 3)],
                         ids=["dedup_business_key", "outcome_counts"])
def test_values_are_decoded_once_for_each_scan(spark, sf001, fn, scans):
    plan = fn(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == scans
