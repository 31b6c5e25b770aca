"""The screen over all quote dates, and what followed its flags."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.dates import expiry_calendar, in_expiry_calendar
from ledgerflow.operators import options_by_day as by_day
from ledgerflow.plans import options
from ledgerflow.sources.tables import SCHEMAS, read_table


def test_rows_of_each_date_equal_the_screen_of_that_date(spark, sf001):
    found = options.option_spike_scan_by_day(spark, sf001).cache()
    dates = [row.quote_date for row in read_table(spark, sf001, "option_chain").select("quote_date").distinct().collect()]
    assert len(dates) == 3 and found.count() > 0
    for date in dates:
        single = options.option_spike_scan(spark, sf001, as_of=date).collect()
        assert sorted(found.where(F.col("as_of") == date).drop("as_of").collect()) == sorted(single)


def test_written_tables_hold_every_scored_contract(spark, sf0001, tmp_path):
    found = options.option_spike_scan_by_day(spark, sf0001, out_dir=str(tmp_path / "run"))
    scored = spark.read.parquet(str(tmp_path / "run" / "scored"))
    assert {path.name.split("=")[0] for path in (tmp_path / "run" / "scored").iterdir() if path.is_dir()} == {"as_of"}
    assert scored.count() == spark.read.parquet(str(tmp_path / "run" / "top")).count() >= found.count()
    single = options.scored_contracts(spark, sf0001, "2024-03-27").select("symbol", "median", "mad", "z", "previous_close")
    assert sorted(single.collect()) == sorted(scored.where("as_of = '2024-03-27'").select(single.columns).collect())


@pytest.mark.parametrize("as_of", ["2024-01-31", "2024-03-15", "2024-12-20", "2023-02-28"])
def test_calendar_predicate_equals_the_calendar(spark, as_of):
    days = spark.range(500).select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("expiry"))
    listed = days.where(in_expiry_calendar(F.col("expiry"), F.to_date(F.lit(as_of)))).orderBy("expiry").collect()
    assert listed == expiry_calendar(spark, as_of).orderBy("expiry").collect()


def test_windows_meet_across_bins(spark):
    start = dt.date(2024, 1, 1)
    bars = spark.createDataFrame([("A", start + dt.timedelta(i), i, float(i)) for i in range(200)], SCHEMAS["daily_bars"])
    dates = [start + dt.timedelta(i) for i in range(0, 230, 7)]
    wanted = spark.createDataFrame([(date, "A") for date in dates], "as_of date, symbol string")
    found = {row.as_of: row for row in by_day.trailing_bars(bars, wanted).collect()}
    for date in dates:
        days = [day for day in (date - dt.timedelta(i) for i in range(1, 40)) if start <= day < start + dt.timedelta(200) and day.weekday() < 5]
        assert [bar.trade_date for bar in found[date].history] == days[:20] if days else date not in found


def test_closes_may_be_old_and_never_come_from_the_day_itself(spark):
    day = dt.date
    bars = spark.createDataFrame([("A", day(2020, 1, 6), 1, 5.0), ("A", day(2024, 1, 2), 1, 7.0), ("B", day(2024, 1, 2), 1, 9.0)],
                                 SCHEMAS["daily_bars"])
    asked = spark.createDataFrame([(day(2024, 1, 2), "A"), (day(2024, 1, 3), "A"), (day(2024, 1, 2), "B"), (day(2024, 1, 2), "C")],
                                  "as_of date, ticker string")
    closes = {(row.ticker, row.as_of): row.close for row in by_day.underlying_closes(bars, asked).collect()}
    assert closes == {("A", day(2024, 1, 2)): 5.0, ("A", day(2024, 1, 3)): 7.0}


def test_next_quote_of_flagged_contracts(spark):
    d1, d2, d3 = dt.date(2024, 3, 26), dt.date(2024, 3, 27), dt.date(2024, 3, 28)
    flagged = spark.createDataFrame([(d1, "A", 2.0), (d2, "A", 4.0), (d3, "A", 1.0), (d1, "B", 0.0), (d1, "C", 1.0)],
                                    "as_of date, symbol string, last_price double")
    quotes = [(d1, "A", 2.0, 1), (d2, "A", 4.0, None), (d2, "A", 4.0, None), (d3, "A", None, 3), (d3, "B", 5.0, 1), (d3, "a", 9.0, 9)]
    chain = spark.createDataFrame([(date, "T", d3, "call", symbol, 1.0, 7, volume, price, 0) for date, symbol, price, volume in quotes],
                                  SCHEMAS["option_chain"])
    rows = sorted(tuple(row)[:2] + tuple(row)[3:] for row in by_day.next_quotes(flagged, chain).collect())
    assert rows == [(d1, "A", d2, 4.0, None, 7, 1.0), (d1, "B", d3, 5.0, 1, 7, None), (d1, "C", None, None, None, None, None),
                    (d2, "A", d3, None, 3, 7, None), (d3, "A", None, None, None, None, None)]


def test_follow_up_keeps_every_flag(spark, sf001):
    followed = options.spike_follow_up(spark, sf001)
    assert followed.count() == options.option_spike_scan_by_day(spark, sf001).count()
    assert followed.where("next_date is not null and next_date <= as_of").count() == 0


def test_screen_of_made_up_quotes(spark, tmp_path):
    """One contract whose volume and price jump, and others that fail one rule each."""
    day, monthly = dt.date(2024, 3, 28), dt.date(2024, 5, 17)
    quotes = {"jumps": (12.0, 500, 2.0), "as ever": (12.0, 12, 2.0), "cheaper": (12.0, 500, 0.5), "too near": (11.0, 500, 2.0),
              "too far": (15.0, 500, 2.0)}
    chain = [(day, "T", monthly, "call", name, strike, 100, volume, price, i) for i, (name, (strike, volume, price)) in enumerate(quotes.items())]
    chain.append((day, "T", monthly, "put", "put", 12.0, 100, 500, 2.0, 9))
    bars = [("T", dt.date(2024, 3, 27), 1, 10.0)]
    bars += [(row[4], day - dt.timedelta(back), 10 + back % 3, 1.0) for row in chain for back in range(1, 35)]
    spark.createDataFrame(chain, SCHEMAS["option_chain"]).write.parquet(f"{tmp_path}/option_chain.parquet")
    spark.createDataFrame(bars, SCHEMAS["daily_bars"]).write.parquet(f"{tmp_path}/daily_bars.parquet")
    for rows in (options.option_spike_scan(spark, str(tmp_path)), options.option_spike_scan_by_day(spark, str(tmp_path))):
        assert [(row.symbol, row.history_days, row.median, row.previous_close) for row in rows.collect()] == [("jumps", 20, 11.0, 1.0)]
