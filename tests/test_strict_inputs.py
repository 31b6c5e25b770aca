"""Values at the edge of what is valid, made up for these tests."""

from ledgerflow.operators import events, profiles, sequences, transactions
from ledgerflow.session import new_run_dir
from ledgerflow.sources import vendor
from ledgerflow.streaming.ledger import late_events, output, run_ledger_stream
from pyspark.sql import functions as F


def test_transaction_values(spark):
    good = '{"merchantId":"m","transactionId":"t","amount":1,"eventTimestampMs":5}'
    bad = [good.replace('"m"', "7"), good.replace('"m"', "{}"), good.replace('"t"', "null"), good.replace(":1,", ':"1",'),
           good.replace(":1,", ":NaN,"), good.replace(":5", ":5.5"), good.replace(":5", ':"5"'), good + " x", good + good,
           f"{good},{good}", good + "]", good.replace('"', "'"), good[:-3], "", "null", "[1]", "{}"]
    rows = [(bytearray(value.encode()),) for value in [good, " " + good + " ", *bad]]
    rows += [(bytearray(good.encode().replace(b"m", b"\xff", 1)),), (None,)]
    got = transactions.validate_schema(spark.createDataFrame(rows, "value binary")).collect()
    assert [row.valid for row in got] == [True, True] + [False] * (len(bad) + 2)
    assert (got[0].merchant_id, got[0].transaction_id, got[0].amount) == ("m", "t", 1.0)
    assert all(row.merchant_id is None and row.event_time is None for row in got[2:])


def test_event_with_text_amount_is_decoded(spark):
    values = ['{"id":"a","merchantId":"m","amount":"12"}', '{"id":"a","amount":NaN}', "{}", '{"id":"a"} x', "{'id':'a'}", None]
    got = events.decode(spark.createDataFrame([(value,) for value in values], "value string")).collect()
    assert [row.parsed for row in got] == [True, True, True, False, False, False]
    assert (got[0].merchant_id, got[0].amount) == ("m", None) and got[1].amount != got[1].amount


def test_profile_and_response_bodies(spark):
    rows = [('{"merchantName":"n"}',), ('{"merchantName":"n"} x',)]
    names = spark.createDataFrame(rows, "value string").select(profiles.profile_name(F.col("value")))
    assert [row[0] for row in names.collect()] == ["n", None]
    body = '{"s":"ok","optionSymbol":["A","B"],"strike":[1,2],"openInterest":[3000000000,"12.0"]}'
    responses = spark.createDataFrame([(1, "marketdata", "chain", "T", 200, body, None), (2, "marketdata", "chain", "T", 200, body + " x", None)],
                                      "response_id long, provider string, endpoint string, ticker string, http_status int, "
                                      "body string, expiry date")
    triaged = vendor.triage(responses)
    assert [row.outcome for row in triaged.orderBy("response_id").collect()] == ["ok", "api_error"]
    assert [row.open_interest for row in vendor.chain_columnar(triaged)[0].orderBy("pos").collect()] == [0, 12]


def test_checksum_and_merge_targets(spark):
    n = 2_000_000_001
    row = sequences.missing_by_checksum(spark.createDataFrame([(1, n)], "g long, v long"), "g", "v").first()
    assert row.missing == n * (n + 1) // 2 - n
    totals = spark.createDataFrame([(1, 2, 2.0), (2, 1, 1.0), (3, 1, 5.0)], "box long, items long, total_weight double")
    owners = spark.createDataFrame([(1, 10), (2, 10), (3, 11)], "box long, owner long")
    merged = {row.box: (row.is_target, row["items"]) for row in sequences.merge_into_first(totals, owners, "box", "owner").collect()}
    assert merged == {1: (True, 3), 2: (False, 1), 3: (False, 1)}


def test_late_ledger_events_are_kept_aside(spark):
    run, source = new_run_dir(spark, "test"), new_run_dir(spark, "test")
    schema = "seq bigint, account_id string, event_type string, value double, ts timestamp"
    buy = lambda seq: (seq, "a", "purchase", 1.0, None)
    for rows in ([buy(-1), buy(3)], [buy(2), buy(3), buy(4)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        run_ledger_stream(spark, source, run)
    assert [row.running_total for row in output(spark, run).orderBy("seq").collect()] == [1.0, 2.0, 3.0]
    assert [row.seq for row in late_events(spark, run).collect()] == [2]
