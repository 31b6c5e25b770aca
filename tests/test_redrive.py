"""Transactions whose lookups fail, replayed one by one in plain Python."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import transactions as tr
from ledgerflow.plans import redrive
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import SCHEMAS, read_table


def lookup(merchant, at, outages):
    """(succeeds, attempts) of a lookup at one time."""
    covering = [o for o in outages.get(merchant, []) if o.starts_at <= at and (o.ends_at is None or at < o.ends_at)]
    if any(o.http_status == 400 for o in covering):
        return False, 1
    failing = max((o.failed_calls for o in covering), default=0)
    return failing < 3, min(failing + 1, 3)


def by_merchant(outages):
    found = {}
    for outage in outages.collect():
        found.setdefault(outage.merchant_id, []).append(outage)
    return found


def replayed(records, outages):
    produced, failed, rows = set(), set(), {}
    for r in sorted(records, key=lambda r: (r.ts, r.partition, r.offset)):
        outcome, reason, attempts, recovered = "dead_lettered", "SCHEMA_VALIDATION", 0, False
        if r.valid and r.transaction_id in produced:
            outcome, reason = "skipped", None
        elif r.valid:
            ok, attempts = lookup(r.merchant_id, r.ts, outages)
            outcome, reason = ("produced", None) if ok else ("dead_lettered", "PROCESSING_ERROR")
            recovered = ok and r.transaction_id in failed
            (produced if ok else failed).add(r.transaction_id)
        rows[r.partition, r.offset] = (r.transaction_id, r.merchant_id, outcome, reason, attempts, recovered)
    return rows, produced


@pytest.fixture(scope="module")
def replay(spark, sf001):
    out = new_run_dir(spark, "test-replay")
    return out, redrive.lookup_failure_replay(spark, sf001, out).collect()


def test_replay_equals_one_record_at_a_time(spark, sf001, replay):
    outages = by_merchant(read_table(spark, sf001, "lookup_outages"))
    records = tr.validate_schema(tr.distinct_records(read_table(spark, sf001, "txn_log"))).collect()
    expected, _ = replayed(records, outages)
    assert {(r.partition, r.offset): tuple(r)[2:] for r in replay[1]} == expected
    assert any(r.recovered for r in replay[1]) and {r.attempts for r in replay[1]} == {0, 1, 2, 3}


def test_replay_writes_what_its_labels_say(spark, replay):
    out, rows = replay
    output = spark.read.parquet(f"{out}/output")
    assert output.where("key <> merchant_id").count() == 0
    assert {(r.partition, r.offset) for r in output.collect()} == {(r.partition, r.offset) for r in rows if r.outcome == "produced"}
    letters = {(r.partition, r.offset): r for r in spark.read.parquet(f"{out}/dead_letters").collect()}
    assert letters.keys() == {(r.partition, r.offset) for r in rows if r.outcome == "dead_lettered"}
    for r in rows:
        if r.outcome == "dead_lettered":
            headers = {h.key: bytes(h.value).decode() for h in letters[r.partition, r.offset].headers}
            assert headers == {"failure-classification": r.classification, "original-topic": "merchant-transactions",
                               "original-partition": str(r.partition), "original-offset": str(r.offset)}
    counts = spark.read.parquet(f"{out}/counts").first()
    assert (counts.consumed, counts.produced) == (len(rows), output.count())
    progress = {r.partition: r.next_handled for r in spark.read.parquet(f"{out}/progress").collect()}
    assert progress == {p: 1 + max(r.offset for r in rows if r.partition == p) for p in {r.partition for r in rows}}


def test_redrive_equals_one_record_at_a_time(spark, sf001, replay):
    outages = by_merchant(read_table(spark, sf001, "lookup_outages"))
    letters = spark.read.parquet(f"{replay[0]}/dead_letters").where("classification = 'PROCESSING_ERROR'")
    produced = {r.transaction_id for r in replay[1] if r.outcome == "produced"}
    # A time at which a merchant that misses a transaction is out.
    missing = {r.merchant_id for r in tr.validate_schema(letters).collect() if r.transaction_id not in produced}
    at = next(o.starts_at for m in sorted(missing) for o in outages[m] if not lookup(m, o.starts_at, outages)[0])
    expected = {}
    for r in sorted(tr.validate_schema(letters).collect(), key=lambda r: (r.ts, r.partition, r.offset)):
        outcome = "skipped" if r.transaction_id in produced else "produced" if lookup(r.merchant_id, at, outages)[0] else "failed"
        if outcome == "produced":
            produced.add(r.transaction_id)
        expected[r.partition, r.offset] = (r.transaction_id, outcome, r.merchant_id if outcome == "produced" else None)
    found = redrive.dead_letter_redrive(spark, sf001, str(at)).collect()
    assert {(r.partition, r.offset): (r.transaction_id, r.outcome, r.enriched_merchant_id) for r in found} == expected
    assert {outcome for _, outcome, _ in expected.values()} == {"skipped", "produced", "failed"}


def made_up_log(spark):
    """Invented transactions: of t1 and t2 two copies, while merchant A is out."""
    def row(i, merchant, transaction):
        value = json.dumps({"merchantId": merchant, "transactionId": transaction, "amount": 1.5, "eventTimestampMs": 5})
        return merchant, bytearray(value.encode()), "merchant-transactions", 0, i, dt.datetime(2024, 1, 1, i)

    rows = [row(1, "A", "t1"), row(2, "A", "t2"), row(3, "B", "t3"), row(4, "A", "t2"), row(6, "A", "t1"), row(5, "C", "t4")]
    log = spark.createDataFrame(rows, SCHEMAS["txn_log"])
    outages = [(1, "A", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 5), 503, 4),
               (2, "C", dt.datetime(2024, 1, 1), None, 400, 1), (3, "C", dt.datetime(2024, 1, 1), None, 503, 1)]
    return log, spark.createDataFrame(outages, SCHEMAS["lookup_outages"])


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stopped", [False, True])
def test_a_second_redrive_produces_nothing(spark, stopped):
    log, outages = made_up_log(spark)
    out = new_run_dir(spark, "test-redrive")
    labels = {r.offset: r.outcome for r in redrive.replay_with_outages(log, outages, out).collect()}
    assert labels == {1: "dead_lettered", 2: "dead_lettered", 3: "produced", 4: "dead_lettered", 5: "dead_lettered", 6: "produced"}
    letters = spark.read.parquet(f"{out}/dead_letters")

    def stop():
        if stopped:
            raise Stopped

    try:
        first = redrive.redrive(letters, outages, f"{out}/output", f"{out}/first", after_output=stop)
        assert {r.offset: r.outcome for r in first.collect()} == {1: "skipped", 2: "produced", 4: "skipped", 5: "failed"}
    except Stopped:
        assert stopped
    again = redrive.redrive(letters, outages, f"{out}/output", f"{out}/second")
    assert {r.offset: r.outcome for r in again.collect()} == {1: "skipped", 2: "skipped", 4: "skipped", 5: "failed"}
    produced = spark.read.parquet(f"{out}/output").groupBy("transaction_id").count()
    assert sorted(map(tuple, produced.collect())) == [("t1", 1), ("t2", 1), ("t3", 1)]
    left = spark.read.parquet(f"{out}/second/dead_letters")
    assert left.collect() == letters.where(F.col("offset") == 5).collect()


def test_only_records_with_failed_lookups_carry_their_payload(spark, tmp_path):
    from ledgerflow.plans.redrive import replay_with_outages
    # Made-up transactions: one of a merchant in an outage, one of another, and one that is no JSON.
    text = '{"merchantId":"%s","transactionId":"%s","amount":1,"eventTimestampMs":1700000000000}'
    values = [text % ("down", "a"), text % ("up", "b"), "no json"]
    log = spark.createDataFrame([("k", bytearray(v.encode()), "made-up", 0, i) for i, v in enumerate(values)],
                                "key string, value binary, topic string, partition int, offset bigint"
                                ).selectExpr("*", "timestamp'2024-01-05 12:00:00' ts")
    outages = spark.sql("select 1L outage_id, 'down' merchant_id, timestamp'2024-01-05' starts_at, "
                        "cast(null as timestamp) ends_at, 400 http_status, 9 failed_calls")
    kept = {r.offset: r.value and bytes(r.value).decode() for r in replay_with_outages(log, outages, f"{tmp_path}/out").collect()}
    assert kept == {0: values[0], 1: None, 2: values[2]}
    letters = spark.read.parquet(f"{tmp_path}/out/dead_letters").collect()
    assert {(r.offset, r.key, r.topic, bytes(r.value).decode()) for r in letters} == {(i, "k", "made-up", values[i]) for i in (0, 2)}
