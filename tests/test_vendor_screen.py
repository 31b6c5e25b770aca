"""The screen from raw vendor responses, on made-up ones and on whole tables."""

import datetime as dt
import json

from ledgerflow.plans import options, vendor_screen
from ledgerflow.session import new_run_dir
from ledgerflow.sources import feeds
from ledgerflow.sources.tables import RESPONSES

DAY, BEFORE, MONTHLY = dt.date(2024, 3, 28), dt.date(2024, 3, 27), dt.date(2024, 5, 17)


class Answers:
    """Invented vendor responses, numbered in the order in which they came."""

    def __init__(self):
        self.rows = []

    def add(self, provider, endpoint, body, symbol=None, expiry=None, day=DAY, page=1, status=200, ticker="T"):
        number = len(self.rows)
        body = body if isinstance(body, str) else json.dumps(body)
        self.rows.append((number, provider, endpoint, ticker, symbol, expiry, day, page, status, body,
                          dt.datetime(2024, 3, 28) + dt.timedelta(minutes=number)))

    def table(self, spark, folder):
        spark.createDataFrame(self.rows, RESPONSES).write.parquet(f"{folder}/screen_responses.parquet")
        return folder


def columnar_answers(answers, symbols):
    answers.add("marketdata", "stock_quote", {"s": "ok", "prevClose": [], "last": [10.0]})
    n = len(symbols)
    answers.add(" MarketData", "chain", {"s": "ok", "optionSymbol": symbols, "strike": [12.0] * n, "openInterest": ["50.0"] * n,
                                         "volume": [500] * n, "last": [2.0] * n}, expiry=MONTHLY)
    for symbol in symbols:
        for back in range(1, 30):
            day = DAY - dt.timedelta(back)
            answers.add("marketdata", "option_quote", {"s": "ok", "volume": [back % 5], "last": [1.0]}, symbol, MONTHLY, day)


def test_columnar_screen_skips_single_contracts(spark):
    answers = Answers()
    columnar_answers(answers, ["A", "B", "C", "A", "D"])
    answers.add("marketdata", "option_quote", "<html>slow down</html>", "B", MONTHLY, BEFORE, status=429)
    answers.add("marketdata", "option_quote", {"s": "error", "errmsg": "?"}, "C", MONTHLY, BEFORE)
    answers.add("marketdata", "option_quote", "", "D", MONTHLY, BEFORE, status=500)
    answers.add("marketdata", "option_quote", {"s": "ok", "volume": [7], "last": [3.0]}, "D", MONTHLY, BEFORE)
    out = new_run_dir(spark, "test")
    flagged = vendor_screen.vendor_spike_scan(spark, answers.table(spark, out), out_dir=f"{out}/run").collect()
    # B's quote is refused; C's has no data, so its history is shorter and its previous close 0;
    # D's failed answer was fetched again, and its price did not rise.
    assert {row.symbol: (row.history_days, row.previous_close) for row in flagged} == {"A": (20, 1.0), "C": (20, 0.0)}
    scored = spark.read.parquet(f"{out}/run/scored")
    assert sorted(row.symbol for row in scored.collect()) == ["A", "C", "D"]
    errors = {(row.error, row.symbol, row.outcome) for row in spark.read.parquet(f"{out}/run/errors").collect()}
    assert errors == {("skipped_contract", "B", "rate_limit"), ("failed_response", "B", "rate_limit"), ("failed_response", "C", "api_error")}


def nested_chain(symbols):
    return {"status": "OK", "results": [{"details": {"ticker": s, "strike_price": 12.0} if s else {"strike_price": 12.0},
                                         "open_interest": 5, "day": {"volume": 100, "close": 2.0}} for s in symbols]}


def test_nested_screen(spark):
    answers = Answers()
    answers.add("polygon", "prev_close", {"status": "OK", "results": [{"c": 10.0}]})
    answers.add("polygon", "chain", nested_chain(["A", None]), expiry=MONTHLY)
    answers.add("polygon", "chain", nested_chain(["B", "C"]), expiry=MONTHLY, page=2)
    answers.add("polygon", "chain", nested_chain(["E"]), expiry=dt.date(2024, 6, 21))
    answers.add("polygon", "chain", "{}", expiry=dt.date(2024, 6, 21), page=2, status=503)
    answers.add("polygon", "chain", nested_chain(["U"]), expiry=MONTHLY, ticker="U")
    for symbol in "ABC":
        answers.add("polygon", "bars", {"status": "OK", "results": [{"v": v} for v in [None, 2, 3] + [1] * 17 + [9000] * 5]}, symbol, MONTHLY)
    answers.add("polygon", "option_prev", {"status": "OK", "results": [{"c": 1.5}]}, "A", MONTHLY)
    answers.add("polygon", "option_prev", {"status": "ERROR"}, "B", MONTHLY, status=403)
    answers.add("polygon", "option_prev", {"status": "OK", "results": []}, "C", MONTHLY)
    out = new_run_dir(spark, "test")
    flagged = vendor_screen.vendor_spike_scan(spark, answers.table(spark, out), out_dir=f"{out}/run").collect()
    assert {row.symbol: (row.history_days, row.median, row.previous_close) for row in flagged} == {"A": (20, 1.0, 1.5), "C": (20, 1.0, 0.0)}
    errors = sorted((row.error, row.ticker, row.symbol or "", row.outcome or "") for row in spark.read.parquet(f"{out}/run/errors").collect())
    assert errors == [("failed_chain", "T", "", ""), ("failed_response", "T", "", "http_error"), ("failed_response", "T", "B", "auth"),
                      ("no_close", "U", "", ""), ("skipped_contract", "T", "?", "no_symbol"), ("skipped_contract", "T", "B", "auth")]


def test_both_vendors_side_by_side(spark):
    answers = Answers()
    listed = {"s": "ok", "optionSymbol": ["A", "B", "A", "D"], "strike": [12.0] * 4, "openInterest": [5, 6, 7, 5], "volume": [100] * 4,
              "last": [2.0] * 4}
    answers.add("marketdata", "chain", listed, expiry=MONTHLY)
    answers.add("polygon", "chain", nested_chain(["A", "B", "C", None]), expiry=MONTHLY)
    answers.add("marketdata", "chain", {"s": "no_data"}, expiry=DAY)
    answers.add("polygon", "chain", nested_chain(["E"]), expiry=DAY)
    answers.add("marketdata", "chain", {"s": "ok", "strike": [1.0]}, expiry=None)
    answers.add("polygon", "chain", nested_chain(["F"]), expiry=None)
    decoded = feeds.decode_latest(spark.createDataFrame(answers.rows, RESPONSES))
    found = {row.symbol: (row.status, row.columnar_open_interest, row.nested_open_interest) for row in feeds.reconcile(decoded).collect()}
    assert found == {"A": ("equal", 5, 5), "B": ("different", 6, 5), "C": ("missing", None, 5), "D": ("missing", 5, None),
                     "E": ("missing", None, 5), "F": ("unanswered", None, 5)}


def test_screen_of_whole_answers_agrees_with_the_tables(spark, sf001):
    """The responses were made from the option tables; only failures differ."""
    out = new_run_dir(spark, "test")
    flagged = vendor_screen.vendor_spike_scan(spark, sf001, out_dir=out).where("shape = 'columnar'").drop("shape")
    known = {row.symbol: row for row in options.option_spike_scan(spark, sf001).collect()}
    same = [row == known.get(row.symbol) for row in flagged.collect()]
    assert len(same) >= len(known) / 2 and sum(same) >= 0.8 * len(same)


def test_feeds_hold_each_row_once(spark, sf001):
    out = new_run_dir(spark, "test")
    rows = vendor_screen.screened_feeds(spark, sf001, out_dir=out)
    assert rows.groupBy("feed", "response_id", "pos").count().where("count > 1").count() == 0
    assert {row.feed for row in rows.select("feed").distinct().collect()} == {"contract", "bar", "close"}
    assert rows.count() == sum(spark.read.parquet(f"{out}/{name}").count() for name in ("contracts", "bars", "closes"))
