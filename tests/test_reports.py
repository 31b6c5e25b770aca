"""Daily reports: names, late changes, drift and notional values."""

import datetime as dt
import json
import statistics

from pyspark.sql import functions as F

from ledgerflow.operators import profiles as pr
from ledgerflow.operators import transactions as tr
from ledgerflow.plans import merchant, options, redrive, transactions
from ledgerflow.sources.tables import SCHEMAS, read_table


def test_names_that_end_return_and_repeat(spark):
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    def named(name):
        return json.dumps({"merchantName": name})

    values = [("a", named("x"), 1), ("a", named("x"), 2), ("a", None, 3), ("a", named("x"), 4), ("a", named("y"), 5), ("a", named(""), 5),
              ("b", None, 1), ("b", "{", 2), ("b", named(" z "), 3), ("b", "{}", 6)]
    log = spark.createDataFrame([(key, value, 0, i, at(hour)) for i, (key, value, hour) in enumerate(values)], SCHEMAS["merchant_changelog"])
    assert sorted(map(tuple, pr.name_periods(log).collect()), key=str) == sorted([
        ("a", "x", at(1), at(3)), ("a", "x", at(4), at(5)), ("a", "", at(5), None), ("b", " z ", at(3), at(6))], key=str)


def test_names_agree_with_the_enrichment_of_events(spark, sf001):
    periods = merchant.profile_history(spark, sf001)
    events = read_table(spark, sf001, "merchant_event_log").select("partition", "offset", "ts")
    enriched = merchant.enrich_asof(spark, sf001).join(events, ["partition", "offset"])
    named = pr.asof_join(enriched.withColumnRenamed("merchant_name", "known"), periods)
    assert named.count() == enriched.count()
    assert named.where("coalesce(merchant_name, 'unknown') <> known").count() == 0


def test_daily_names_keep_all_totals(spark, sf001):
    named = transactions.merchant_daily_enriched(spark, sf001)
    totals = transactions.merchant_aggregates(spark, sf001)
    assert sorted(named.drop("merchant_name").collect()) == sorted(totals.collect())
    latest = {}
    for row in read_table(spark, sf001, "merchant_changelog").orderBy("ts", "offset", "partition").collect():
        latest.setdefault(row.key, []).append((row.ts.date(), row.value))
    for row in named.collect():
        value = next((value for day, value in reversed(latest.get(row.merchant_id, [])) if day <= row.day), None)
        try:
            name = json.loads(value or "{}").get("merchantName")
        except ValueError:
            name = None
        assert row.merchant_name == ("unknown" if name is None else name)


def test_restated_days(spark, sf001):
    restated = {(r.merchant_id, r.day): r for r in transactions.merchant_restatements(spark, sf001).collect()}
    final = {(r.merchant_id, r.day): r for r in transactions.merchant_aggregates(spark, sf001).collect()}
    assert restated and all((r.transactions, r.total) == final[key][2:] for key, r in restated.items())
    times = read_table(spark, sf001, "txn_log").select("partition", "offset", "ts").distinct()
    late = transactions.transaction_records(spark, sf001).join(times, ["partition", "offset"]).withColumn("day", F.to_date("event_time"))
    late = late.where("ts >= date_add(day, 1)").groupBy("merchant_id", "day").agg(F.count("*").alias("n"), F.max("ts").alias("last"))
    assert {(r.merchant_id, r.day): (r.n, r["last"]) for r in late.collect()} == {
        key: (r.transactions - r.reported_transactions, r.last_change) for key, r in restated.items()}


def test_drift_alerts(spark, sf001):
    rows = redrive.etl_drift_alerts(spark, sf001).collect()
    series = {}
    for row in sorted(rows, key=lambda row: row.day):
        before = [r.records for r in series.setdefault((row.partition, row.metric), [])][-20:]
        median = statistics.median(before) if before else 0
        mad = statistics.median(abs(v - median) for v in before) if before else 0
        assert (row.baseline_days, row.median, row.mad) == (len(before), median, mad)
        assert row.alert == (len(before) >= 10 and abs(0.6745 * (row.records - median) / max(mad, 1)) > 3.5)
        series[row.partition, row.metric].append(row)
    assert len({len(days) for days in series.values()}) == 1
    consumed = sum(row.records for row in rows if row.metric == "consumed")
    assert consumed == sum(row.records for row in rows if row.metric != "consumed")
    assert consumed == tr.distinct_records(read_table(spark, sf001, "txn_log")).count()


def test_flagged_values_are_parts_of_the_traded_ones(spark, sf001):
    rows = options.option_notional(spark, sf001).collect()
    assert any(row.flagged_notional > 0 for row in rows)
    assert all(0 <= row.flagged_notional <= row.traded_notional for row in rows)


def test_inner_enrichment_keeps_events_whose_merchant_has_a_profile(spark, sf001):
    profiles = {row.merchant_id: row.merchant_name for row in merchant.changelog_latest(spark, sf001).collect()}
    left = merchant.enrich_left(spark, sf001).collect()
    expected = {(row.partition, row.offset, profiles[row.merchant_id]) for row in left if row.merchant_id in profiles}
    found = merchant.enrich_inner(spark, sf001).collect()
    assert 0 < len(found) < len(left)
    assert {(row.partition, row.offset, row.merchant_name) for row in found} == expected


def test_projected_events_have_a_scaled_amount_and_no_name_yet(spark, sf001):
    plain, doubled = ({(row.partition, row.offset): row for row in merchant.project_output(spark, sf001, factor).collect()} for factor in (1.0, 2.0))
    decoded = merchant.decode_events(spark, sf001).where("amount > 0 and not isnan(amount)").collect()
    assert plain.keys() == doubled.keys() and {row.merchant_name for row in plain.values()} == {"unknown"}
    checked = [plain[row.partition, row.offset].amount == row.amount == doubled[row.partition, row.offset].amount / 2
               for row in decoded if (row.partition, row.offset) in plain]
    assert len(checked) > 1000 and all(checked)
