"""The option-volume screen for many quote dates in one plan.

Here the date of the screen is a column, ``as_of``.  Each bar serves the
dates up to six weeks after it: contracts and bars meet in bins of time as
long as that window, so a contract looks for its history in two bins, and a
bar is never copied for every date it serves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import in_expiry_calendar, is_weekday, previous_weekday
from ledgerflow.operators import options as op

#: A screen of one date looks back over fewer calendar days than this.
HISTORY_DAYS = max(30, 2 * op.LOOKBACK)
CONTRACT = ("as_of", "symbol")


def quoted_calls(chain: DataFrame) -> DataFrame:
    """Every date's calls that expire in its calendar, nulls as 0.  Rows equal
    in date and symbol are copies, so one of them stays."""
    return (chain.where((F.col("side") == "call") & in_expiry_calendar(F.col("expiry"), F.col("quote_date")))
            .select(F.col("quote_date").alias("as_of"), "ticker", "expiry", "symbol", "strike",
                    F.coalesce("open_interest", F.lit(0)).alias("open_interest"),
                    F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
                    F.coalesce("last_price", F.lit(0.0)).alias("last_price"), "source_pos")
            .distinct())


def underlying_closes(bars: DataFrame, asked: DataFrame) -> DataFrame:
    """For each ``(as_of, ticker)``, the close of the ticker's latest bar
    before that date, however old; dates without one are left out.

    Dates and bars of a ticker are sorted together: a few hundred rows a year.
    """
    dates = asked.select("ticker", F.col("as_of").alias("day"), F.lit(None).cast("double").alias("close")).distinct()
    closes = (bars.join(dates.select(F.col("ticker").alias("symbol")).distinct(), "symbol", "left_semi")
              .select(F.col("symbol").alias("ticker"), F.col("trade_date").alias("day"), "close"))
    # A date comes before the bar of that day.
    earlier = Window.partitionBy("ticker").orderBy("day", F.col("close").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    return (dates.unionByName(closes).withColumn("latest", F.last("close", ignorenulls=True).over(earlier))
            .where(F.col("close").isNull() & F.col("latest").isNotNull())
            .select("ticker", F.col("day").alias("as_of"), F.col("latest").alias("close")))


def top_contracts(chain: DataFrame, bars: DataFrame) -> DataFrame:
    """Each date's out-of-the-money calls with the largest open interests."""
    calls = quoted_calls(chain)
    band = op.strike_band(calls.join(underlying_closes(bars, calls), ["as_of", "ticker"]))
    return op.top_open_interest(band, listing=("as_of", "ticker", "expiry"))


def trailing_bars(bars: DataFrame, contracts: DataFrame, lookback: int = op.LOOKBACK) -> DataFrame:
    """For each ``(as_of, symbol)`` that has bars in the window before its
    date: ``history``, the latest ``lookback`` weekday bars, latest first, and
    ``previous_close``, null without a bar on the weekday before."""
    def time_bin(day):
        return F.floor(F.unix_date(day) / HISTORY_DAYS)

    day = F.col("trade_date")
    wanted = contracts.select(*CONTRACT, F.explode(F.array_distinct(F.array(
        time_bin(F.date_sub("as_of", HISTORY_DAYS - 1)), time_bin(F.date_sub("as_of", 1))))).alias("bin"))
    eligible = (bars.where(is_weekday(day)).withColumn("bin", time_bin(day)).join(wanted, ["symbol", "bin"])
                .where((day < F.col("as_of")) & (day > F.date_sub("as_of", HISTORY_DAYS))))
    volume = F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume")
    return (eligible.groupBy(*CONTRACT)
            .agg(F.collect_set(F.struct("trade_date", volume)).alias("bars"),
                 F.max(F.when(day == previous_weekday(F.col("as_of")), F.col("close"))).alias("previous_close"))
            .select(*CONTRACT, F.slice(F.sort_array("bars", asc=False), 1, lookback).alias("history"), "previous_close"))


def score_contracts(top: DataFrame, bars: DataFrame) -> DataFrame:
    """The contracts of :func:`top_contracts` with their statistics and flags.
    ``top`` is read twice; pass a stored table."""
    trailing = trailing_bars(bars, top)
    stats = op.history_stats(trailing, keys=(*CONTRACT, "previous_close"))
    scored = op.with_history_stats(top, stats, keys=CONTRACT)
    return op.score(scored.withColumn("previous_close", F.coalesce("previous_close", F.lit(0.0)))).withColumnRenamed(
        "n", "history_days")


def next_quotes(flagged: DataFrame, chain: DataFrame) -> DataFrame:
    """Each flagged contract with its next quote after ``as_of``, if any.

    ``flagged`` has ``as_of, symbol, last_price``.  Only quotes of flagged
    symbols leave the scan: the few flagged rows are joined to the chain, and
    of their later quotes the earliest stays.
    """
    quotes = chain.select("symbol", F.struct("quote_date", "last_price", "volume", "open_interest").alias("quote"))
    later = (quotes.join(flagged.select(*CONTRACT).distinct(), "symbol").where(F.col("quote.quote_date") > F.col("as_of"))
             .groupBy(*CONTRACT).agg(F.min("quote").alias("next")))
    change = F.when(F.col("last_price") != 0, F.col("next.last_price") / F.col("last_price") - 1)
    return flagged.join(later, list(CONTRACT), "left").select(
        *CONTRACT, "last_price", F.col("next.quote_date").alias("next_date"), F.col("next.last_price").alias("next_last_price"),
        F.col("next.volume").alias("next_volume"), F.col("next.open_interest").alias("next_open_interest"),
        change.alias("price_change"))
