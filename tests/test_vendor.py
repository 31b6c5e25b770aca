"""Vendor-response triage and payload decoding on made-up responses."""

import datetime as dt

from ledgerflow.sources import vendor as vd

SCHEMA = ("response_id bigint, provider string, endpoint string, ticker string, symbol string, "
          "expiry date, trade_date date, page int, http_status int, body string, fetched_at timestamp")
E = dt.date(2024, 5, 17)
D = dt.date(2024, 3, 28)
T = dt.datetime(2024, 3, 28, 12)


def responses(spark):
    # Made-up vendor payloads covering both shapes and their failure modes.
    rows = [
        (1, "marketdata", "chain", "AAA", None, E, D, 1, 200,
         '{"s":"ok","optionSymbol":["A1","A2"],"strike":[10.0,11.0],"openInterest":["12.0",3],'
         '"volume":[5,null],"last":[1.5]}', T),
        (2, " MarketData ", "chain", "AAB", None, E, D, 1, 203,
         '{"s":"ok","optionSymbol":["B1"],"openInterest":[1]}', T),
        (3, "marketdata", "chain", "AAC", None, E, D, 1, 200, '{"s":"no_data"}', T),
        (4, "marketdata", "option_quote", "AAA", "A1", None, D, 1, 401, '{"s":"error"}', T),
        (5, "marketdata", "option_quote", "AAA", "A1", None, D, 1, 200, '<html>oops</html>', T),
        (6, "mdapp", "chain", "AAA", None, E, D, 1, 200, '{"s":"ok"}', T),
        (7, "polygon", "chain", "PPP", None, E, D, 1, 200,
         '{"status":"OK","results":[{"details":{"ticker":"P1","strike_price":5.0},"open_interest":4,'
         '"day":{"volume":2,"close":0.5}},{"details":{},"day":{}}]}', T),
        (8, "POLYGON", "chain", "PPP", None, E, D, 2, 200,
         '{"status":"OK","results":[{"details":{"ticker":"P3","strike_price":6.0}}]}', T),
        (9, "polygon", "chain", "PPQ", None, E, D, 1, 200, '{"status":"OK","results":[{}]}', T),
        (10, "polygon", "chain", "PPQ", None, E, D, 2, 429, '{"status":"ERROR","error":"slow down"}', T),
        (11, "marketdata", "stock_quote", "AAA", None, None, D, 1, 200, '{"s":"ok","last":[9.5],"prevClose":[]}', T),
        (12, "polygon", "prev_close", "PPP", None, None, D, 1, 200, '{"status":"OK","results":[{"c":7.25}]}', T),
        (13, "marketdata", "option_quote", "AAA", "A1", None, D, 1, 200, '{"s":"ok","volume":[17],"last":[0.9]}', T),
        (14, "polygon", "bars", "PPP", "P1", None, D, 1, 200, '{"status":"OK","results":[{"v":8},{"c":1.0}]}', T),
        (15, "polygon", "chain", "PPR", None, E, D, 1, 200, '{"status":"error","error":"bad key"}', T),
    ]
    return vd.triage(spark.createDataFrame(rows, SCHEMA))


def test_triage(spark):
    t = {r.response_id: (r.shape, r.outcome, r.message) for r in responses(spark).collect()}
    assert t[1] == ("columnar", "ok", None) and t[2][1] == "ok"
    assert t[3][1] == "no_data" and t[4][1] == "auth" and t[5][1] == "api_error"
    assert t[6] == (None, "bad_provider", None) and t[10][1] == "rate_limit"
    assert t[15] == ("nested", "api_error", "bad key")


def test_chains(spark):
    tri = responses(spark)
    col, col_err = vd.chain_columnar(tri)
    rows = sorted((r.response_id, r.pos, r.symbol, r.strike, r.open_interest, r.volume, r.last_price)
                  for r in col.collect())
    assert rows == [(1, 0, "A1", 10.0, 12, 5, 1.5), (1, 1, "A2", 11.0, 3, 0, 0.0)]
    assert [r.response_id for r in col_err.collect()] == [2]
    nest, nest_err = vd.chain_nested(tri)
    got = sorted((r.ticker, r.pos, r.symbol, r.open_interest, r.volume, r.last_price) for r in nest.collect())
    assert got == [("PPP", 0, "P1", 4, 2, 0.5), ("PPP", 1, "?", 0, 0, 0.0), ("PPP", 2, "P3", 0, 0, 0.0)]
    assert sorted(r.ticker for r in nest_err.collect()) == ["PPQ", "PPR"]
    pages = sorted((r.ticker, r.page, r.results, r.failed) for r in vd.chain_pages_union(tri).collect()
                   if r.page is not None)
    assert pages == [("PPP", 1, 2, False), ("PPP", 2, 1, False)]


def test_closes_and_bars(spark):
    tri = responses(spark)
    closes, _ = vd.underlying_close(tri)
    assert {r.ticker: r.close for r in closes.collect()} == {"AAA": 9.5, "PPP": 7.25}
    bars = sorted((r.response_id, r.obs, r.volume) for r in vd.volume_bars(tri).collect())
    assert bars == [(13, None, 17), (14, 0, 8), (14, 1, 0)]


def test_quotes_without_a_volume_give_no_bar(spark):
    bodies = ['{"s":"ok","last":[1.0]}', '{"s":"ok","volume":null}', '{"s":"ok","volume":[]}', '{"s":"ok","volume":[null]}']
    rows = [(i, "marketdata", "option_quote", "AAA", "A1", None, D, 1, 200, body, T) for i, body in enumerate(bodies)]
    bars = vd.volume_bars(vd.triage(spark.createDataFrame(rows, SCHEMA)))
    assert [(r.response_id, r.volume) for r in bars.collect()] == [(3, 0)]
