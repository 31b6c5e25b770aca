"""Edge semantics of the operators on small rows built here, odd rows included."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import expiry_calendar, previous_weekday, third_friday
from ledgerflow.functions.text import tag_terms
from ledgerflow.operators import events as ev
from ledgerflow.operators import options as op
from ledgerflow.operators import profiles as pr
from ledgerflow.operators import sequences as sq
from ledgerflow.operators import transactions as tr
from ledgerflow.sources.vendor import whole_count


def history(spark, rows):
    """rows: (symbol, [volumes]) -> history arrays as trailing_arrays gives them."""
    data = [(s, [(dt.date(2024, 3, 1) + dt.timedelta(days=i), v) for i, v in enumerate(vs)])
            for s, vs in rows]
    return spark.createDataFrame(data, "symbol string, history array<struct<trade_date:date,volume:bigint>>")


def test_history_statistics(spark):
    stats = {r.symbol: r for r in op.history_stats(
        history(spark, [("a", list(range(1, 21))), ("b", [5]), ("c", [4, 1, 9])])).collect()}
    assert (stats["a"].median, stats["a"].mad, stats["a"].p90) == (10.5, 5.0, 18.0)
    assert stats["a"].total == 210
    assert (stats["b"].median, stats["b"].mad, stats["b"].p90) == (5.0, 0.0, 5.0)
    assert (stats["c"].median, stats["c"].mad, stats["c"].p90) == (4.0, 3.0, 9.0)


def test_floor_z_and_flags(spark):
    df = spark.createDataFrame(
        [("nine", 9, 500.0, 100, 10, 0.0, 0.0, 1.0, 0.0), ("ten", 10, 500.0, 100, 10, 0.0, 0.0, 1.0, 0.0),
         ("none", 0, 0.0, 100, 10, 0.0, 0.0, 1.0, 0.0), ("up", 0, 0.0, 100, 10, 0.0, 0.0, 1.0, 1.0)],
        "symbol string, n int, p90 double, open_interest int, volume bigint, median double, "
        "mad double, last_price double, previous_close double")
    r = {x.symbol: x for x in op.score(df).collect()}
    assert r["nine"].floor == 10.0 and r["ten"].floor == 500.0
    assert r["none"].z == pytest.approx(6.745)
    assert r["none"].flagged and r["up"].volume_spike and not r["up"].flagged


def test_calendar_and_weekdays(spark):
    cal = [r.expiry for r in expiry_calendar(spark, "2024-03-28").orderBy("expiry").collect()]
    assert cal == [dt.date(2024, 5, 17), dt.date(2024, 6, 21), dt.date(2024, 7, 19),
                   dt.date(2024, 8, 16), dt.date(2024, 9, 20), dt.date(2024, 10, 18)]
    row = spark.range(1).select(
        third_friday(F.lit(dt.date(2024, 4, 5))).alias("tf"),
        previous_weekday(F.lit(dt.date(2024, 1, 29))).alias("mon"),
        previous_weekday(F.lit(dt.date(2024, 1, 28))).alias("sun")).first()
    assert row.tf == dt.date(2024, 4, 19)
    assert row.mon == dt.date(2024, 1, 26) and row.sun == dt.date(2024, 1, 26)


def test_top_open_interest_ties_keep_source_order(spark):
    band = spark.createDataFrame(
        [("T", dt.date(2024, 5, 17), f"S{i}", 5 if i < 12 else 1, i) for i in range(14)],
        "ticker string, expiry date, symbol string, open_interest int, source_pos bigint")
    top = op.top_open_interest(band).orderBy("rank").collect()
    assert [r.symbol for r in top] == [f"S{i}" for i in range(10)]
    assert {r.in_band for r in top} == {14}


def test_tag_terms(spark):
    df = spark.createDataFrame([("aaaaa",), ("",), (None,), ("the theme",)], "text string")
    tagged, matches = tag_terms(F.col("text"), "aa", "_")
    assert [tuple(r) for r in df.select(tagged, matches).collect()] == [
        ("_aa_aaa", 2), ("", 0), (None, 0), ("the theme", 0)]
    tagged, matches = tag_terms(F.col("text"), "the", "_")
    assert df.select(tagged, matches).collect()[3][0] == "_the _theme"
    tagged, _ = tag_terms(F.col("text"), "", "_")
    assert df.select(tagged).collect()[0][0] == "aaaaa"


def test_group_audits(spark):
    rows = [(1, v) for v in [2, 3, 5, 1]] + [(2, v) for v in [0, 4, 1, 4]] + [(3, 7), (4, None),
            (5, 3037000500), (5, 3037000500 + 1), (5, 5)] + [(6, v) for v in [0, 1, 2, -1]]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    prod = {(r.g, r.v): r.product for r in sq.leave_one_out_product(df, "g", "v").collect()}
    assert [prod[(1, v)] for v in [2, 3, 5, 1]] == [15, 10, 6, 30]
    assert [prod[(2, v)] for v in [0, 4, 1]] == [4, 0, 0]
    assert prod[(3, 7)] == 1 and prod[(5, 5)] is None and prod[(5, 3037000500)] == (3037000500 + 1) * 5
    gaps = {r.g: r.first_gap for r in sq.first_gap(df, "g", "v").collect()}
    assert gaps == {1: 0, 2: 2, 3: 0, 4: 0, 5: 0, 6: 3}
    chk = spark.createDataFrame([(1, v) for v in [6, 2, 3, 5, 1, 7, 9, 4, 8]] + [(2, None)], "g bigint, v int")
    m = {r.g: (r.n, r.missing) for r in sq.missing_by_checksum(chk, "g", "v").collect()}
    assert m[1] == (9, 0) and m[2] == (None, None)


def test_containers(spark):
    orders = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 11)], "o_orderkey bigint, o_custkey bigint")
    items = spark.createDataFrame([(1, 1.2), (1, 1.2), (2, 2.2), (2, 41.0), (3, None), (4, 1.0)],
                                  "l_orderkey bigint, l_quantity double")
    tot = sq.container_totals(orders, items, "o_orderkey", "l_orderkey", "l_quantity")
    t = {r.o_orderkey: (r.items, r.total_weight) for r in tot.collect()}
    assert t[3] == (1, 0.0) and t[1][1] == pytest.approx(2.4)
    merged = {r.o_orderkey: r for r in sq.merge_into_first(tot, orders, "o_orderkey", "o_custkey").collect()}
    assert merged[1].is_target and merged[1].items == 4 and merged[1].total_weight == pytest.approx(45.6)
    assert not merged[2].is_target and merged[2].items == 2 and not merged[3].is_target


def test_decode_validate_and_render(spark):
    # Made-up event values, including malformed ones.
    log = spark.createDataFrame(
        [("k1", '{"id":"e1","merchantId":"M1","amount":0.125}', 0, 1),
         ("k2", "{}", 0, 2), ("k3", '{"id":"e3","merch', 0, 3), ("", '{"amount":1}', 0, 4),
         ("k5", '{"id":"e5","merchantId":"M5","amount":NaN}', 0, 5),
         ("k6", '{"id":"e6","amount":-1}', 0, 6), (" ", None, 0, 7)],
        "key string, value string, partition int, offset bigint")
    v = {r.offset: r for r in ev.validate(ev.decode(log)).collect()}
    assert v[2].parsed and not v[3].parsed
    assert [v[i].reason for i in range(1, 8)] == [None, "bad_amount", "null_event", "bad_key", None,
                                                   "bad_amount", "null_event"]
    dead = {r.offset: r.value for r in ev.dead_letters(ev.validate(ev.decode(log))).collect()}
    assert dead[3] == "null-event"
    assert dead[6] == 'invalid:{"id":"e6","merchantId":null,"amount":-1.0}'
    text = spark.range(1).select(ev.render(F.lit("e1"), F.lit("M1"), F.lit("A"), F.lit(0.125))).first()[0]
    assert text == "OutputEvent{id=e1 merchantId=M1 merchantName=A amount=0.13}"
    nan = spark.range(1).select(ev.render(F.lit(None).cast("string"), F.lit("M1"), F.lit("A"),
                                          F.lit(float("nan")))).first()[0]
    assert nan == "OutputEvent{id=null merchantId=M1 merchantName=A amount=NaN}"


def test_uppercase_full_mappings(spark):
    row = spark.range(1).select(F.upper(F.lit("straße ﬁ i İ"))).first()[0]
    assert row == "STRASSE FI I İ"


def test_asof_ties_tombstones_and_order(spark):
    t = dt.datetime
    changelog = spark.createDataFrame(
        [("M1", '{"merchantName":"old"}', 0, 1, t(2024, 1, 1)),
         ("M1", '{"merchantName":"tie-low"}', 0, 2, t(2024, 1, 5)),
         ("M1", '{"merchantName":"tie-high"}', 0, 3, t(2024, 1, 5)),
         ("M1", None, 0, 4, t(2024, 2, 1)),
         ("M2", "{bad", 0, 5, t(2024, 1, 1))],
        "key string, value string, partition int, offset bigint, ts timestamp")
    events = spark.createDataFrame(
        [("M1", 1, t(2023, 12, 31)), ("M1", 2, t(2024, 1, 1)), ("M1", 3, t(2024, 1, 5)),
         ("M1", 4, t(2024, 2, 1)), ("M2", 5, t(2024, 1, 2)), (None, 6, t(2024, 1, 2))],
        "merchant_id string, offset bigint, ts timestamp")
    j = pr.asof_join(events, pr.intervals(changelog))
    got = {r.offset: (pr_name, r.live) for r, pr_name in
           ((r, r.profile_name) for r in j.collect())}
    assert got[1] == (None, None) and got[2] == ("old", True) and got[3] == ("tie-high", True)
    assert got[4] == (None, False) and got[5] == (None, True) and got[6] == (None, None)
    latest = {r.merchant_id: r.merchant_name for r in pr.latest(changelog).collect()}
    assert latest == {"M2": None}
    before = {r.merchant_id: r.merchant_name for r in pr.latest(changelog, "2024-01-31").collect()}
    assert before["M1"] == "tie-high"


def _txn(tid, mid, amount, ms):
    return ('{"merchantId":"%s","transactionId":"%s","amount":%s,"eventTimestampMs":%d}'
            % (mid, tid, amount, ms)).encode()


def test_first_success_wins(spark):
    # Made-up transaction records: t1 is sent three times, the first copy
    # names a merchant whose lookup always fails.
    t = dt.datetime
    log = spark.createDataFrame(
        [("k", _txn("t1", "BAD", 1.0, 1), "topic", 0, 0, t(2024, 1, 1)),
         ("k", _txn("t1", "M1", 1.0, 1), "topic", 0, 1, t(2024, 1, 2)),
         ("k", _txn("t1", "M1", 1.0, 1), "topic", 0, 2, t(2024, 1, 3)),
         ("k", _txn("t1", "M1", 1.0, 1), "topic", 0, 2, t(2024, 1, 3)),
         ("k", b'{"merchantId":"M1","transactionId":"t2","amount":"1.0","eventTimestampMs":1}',
          "topic", 1, 0, t(2024, 1, 1)),
         ("k", None, "topic", 1, 1, t(2024, 1, 1))],
        "key string, value binary, topic string, partition int, offset bigint, ts timestamp")

    def lookup(mid):
        if mid == "BAD":
            raise tr.TransientLookupError("service unavailable")
        return mid.lower()
    lookup.paced = False

    records = tr.validate_schema(tr.distinct_records(log))
    lookups = tr.lookup_merchants(records.where("valid"), lookup, pause_s=0.0)
    lab = {(r.partition, r.offset): r for r in tr.label_outcomes(records, lookups).collect()}
    assert len(lab) == 5
    assert (lab[(0, 0)].outcome, lab[(0, 0)].classification) == ("dead_lettered", "PROCESSING_ERROR")
    assert lab[(0, 1)].outcome == "produced" and lab[(0, 1)].enriched_merchant_id == "m1"
    assert lab[(0, 2)].outcome == "skipped"
    assert lab[(1, 0)].classification == "SCHEMA_VALIDATION" and lab[(1, 1)].outcome == "dead_lettered"
    counts = tr.outcome_counts(tr.label_outcomes(records, lookups)).first()
    assert counts.consumed == counts.produced + counts.dead_lettered + counts.skipped


def test_lookup_is_paced(spark):
    merchants = spark.createDataFrame([(f"M{i}",) for i in range(12)], "merchant_id string")

    def slow_service(mid):
        return mid
    start = time.monotonic()
    out = tr.lookup_merchants(merchants, slow_service, concurrency=2, rate=8.0).collect()
    assert len(out) == 12 and all(r.status == "ok" for r in out)
    assert time.monotonic() - start >= 1.0


def test_whole_counts(spark):
    df = spark.createDataFrame([("12.0",), ("12.5",), (None,), ("7",), ("x",)], "t string")
    assert [r[0] for r in df.select(whole_count(F.col("t"))).collect()] == [12, 0, 0, 7, 0]


def test_leave_one_out_large_groups_match_brute_force(spark):
    # A group of 80 distinct members (with a zero), one of 70 without, one
    # of 66 near the bound: products past 64 bits are null, a zero gives 0.
    rows = [(1, v) for v in range(0, 80)] + [(2, v) for v in range(1, 71)] + \
           [(3, v) for v in [1] * 2 + list(range(1, 67))] + [(4, v) for v in [-1, 1, 2, 3]]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    got = {(r.g, r.v): r.product for r in sq.leave_one_out_product(df, "g", "v").collect()}
    members = {}
    for g, v in rows:
        members.setdefault(g, set()).add(v)
    for g, vs in members.items():
        for v in vs:
            p = 1
            for o in vs - {v}:
                p *= o
            want = p if -2 ** 63 <= p < 2 ** 63 else None
            assert got[(g, v)] == want, (g, v)


def test_first_gap_across_blocks_of_integers(spark):
    full = list(range(64))
    rows = [(1, v) for v in full] + [(2, v) for v in full if v != 40] + [(3, v) for v in range(32, 64)] + \
           [(4, v) for v in [*range(32), 70]] + [(5, None)] + [(6, v) for v in (-40, 0, 31, 32)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    assert {r.g: r.first_gap for r in sq.first_gap(df, "g", "v").collect()} == {1: 64, 2: 40, 3: 0, 4: 32, 5: 0, 6: 1}


def test_first_gap_keeps_one_row_of_neighbouring_values(spark):
    plan = sq.first_gap(spark.range(100).selectExpr("id div 10 g", "id % 10 v"), "g", "v")
    assert "bit_or" in plan._jdf.queryExecution().optimizedPlan().toString()


def test_leave_one_out_product_at_the_smallest_integer(spark):
    # The product of -2**62, -2 and -1 is the smallest 64-bit integer, though without -1 it is too large.
    rows = [(1, v) for v in (-2**62, -2, -1, 33)] + [(2, v) for v in (-40, 0, 31, 32)]
    df = spark.createDataFrame(rows, "g bigint, v bigint")
    products = {(r.g, r.v): r.product for r in sq.leave_one_out_product(df, "g", "v").collect()}
    assert products == {(1, -2**62): 66, (1, -2): None, (1, -1): None, (1, 33): -2**63,
                        (2, -40): 0, (2, 0): -40 * 31 * 32, (2, 31): 0, (2, 32): 0}


def test_leave_one_out_product_sorts_no_members(spark):
    """A window would sort every member of the table and hold much of it in memory."""
    products = sq.leave_one_out_product(spark.range(100).selectExpr("id div 10 g", "id % 10 v"), "g", "v")
    assert "Window" not in products._jdf.queryExecution().optimizedPlan().toString()
