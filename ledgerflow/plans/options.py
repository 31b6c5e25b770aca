"""Option-volume screen and its stages as queries over ``option_chain`` and
``daily_bars``.

Each function takes ``(spark, base_dir)`` plus keyword parameters and
returns a DataFrame; ``option_spike_scan`` also writes its scored and
flagged contracts as tables partitioned by ``as_of``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.rows import one_per_key
from ledgerflow.functions.dates import expiry_calendar, previous_weekday as prev_weekday_col
from ledgerflow.functions.dates import third_friday as third_friday_col
from ledgerflow.operators import options as op
from ledgerflow.operators import options_by_day as by_day
from ledgerflow.session import new_run_dir
from ledgerflow.sources.sinks import write_day, write_split
from ledgerflow.sources.tables import read_table

AS_OF = "2024-03-28"

SCAN_COLUMNS = ["ticker", "expiry", "symbol", "strike", "open_interest", "volume",
                "last_price", "history_days", "median", "mad", "floor", "z",
                "previous_close"]


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "option_chain"), read_table(spark, base_dir, "daily_bars")


def _universe(spark, chain, bars, as_of) -> DataFrame:
    calls = op.quotes_on(chain, as_of, "call")
    closes = op.underlying_closes(bars, calls.select("ticker"), as_of)
    return op.scan_universe(calls, closes, expiry_calendar(spark, as_of))


def _top(spark, chain, bars, as_of) -> DataFrame:
    return op.top_open_interest(op.strike_band(_universe(spark, chain, bars, as_of)))


def scored_contracts(spark: SparkSession, base_dir: str, as_of=AS_OF,
                     policy: str = "columnar", top: DataFrame | None = None) -> DataFrame:
    """Every top contract of the screen with its statistics and flags.

    ``top`` (the ranked contracts) is used three times -- as the scored
    rows and as the symbol filter of the history and previous-close scans
    -- so callers that run the plan once pass a materialised copy.
    """
    chain, bars = _inputs(spark, base_dir)
    if top is None:
        top = _top(spark, chain, bars, as_of)
    symbols = top.select("symbol")
    stats = op.history_stats(op.trailing_arrays(bars, symbols, as_of, policy=policy))
    if policy == "columnar":
        pc = op.previous_close_exact(bars, symbols, as_of)
    else:
        pc = op.previous_close_latest(bars, symbols, as_of)
    scored = op.with_history_stats(top, stats).join(pc.drop("has_bar"), "symbol", "left")
    return (op.score(scored.withColumn("previous_close", F.coalesce("previous_close", F.lit(0.0))))
            .withColumnRenamed("n", "history_days"))


def option_spike_scan(spark: SparkSession, base_dir: str, as_of=AS_OF,
                      policy: str = "columnar", out_dir: str | None = None) -> DataFrame:
    """Flagged out-of-the-money monthly calls whose volume is a robust outlier
    against their own trailing history while their price rose.

    Writes three tables below ``out_dir`` (a fresh run folder in the shared
    work folder by default), each partitioned by ``as_of``: ``top`` (the
    ranked contracts, at most 10 per ticker and expiry), ``scored`` (every
    top contract with its statistics and flags) and ``flagged``.  Each is
    computed once from the table written before it, so the chain and bar
    scans behind the ranking run a single time.  Returns the flagged rows.
    """
    out = out_dir or new_run_dir(spark, "option_spike_scan")
    day = str(as_of)
    chain, bars = _inputs(spark, base_dir)
    top = write_day(_top(spark, chain, bars, as_of).withColumn("as_of", F.lit(day)),
                    f"{out}/top", "as_of", day).drop("as_of")
    scored = scored_contracts(spark, base_dir, as_of, policy, top=top).withColumn("as_of", F.lit(day))
    cols = SCAN_COLUMNS + ["candidate", "volume_spike", "flagged", "as_of"]
    written = write_day(scored.select(*cols), f"{out}/scored", "as_of", day)
    flagged = write_day(written.where("flagged").select(*SCAN_COLUMNS, "as_of"),
                        f"{out}/flagged", "as_of", day)
    return flagged.select(*SCAN_COLUMNS)


def option_spike_scan_nested_policy(spark: SparkSession, base_dir: str, as_of=AS_OF,
                                    out_dir: str | None = None) -> DataFrame:
    """The screen under the nested-vendor history rules: calendar-day window
    with any bar, and the latest earlier bar as previous close."""
    return option_spike_scan(spark, base_dir, as_of, policy="nested", out_dir=out_dir)


def option_spike_scan_by_day(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The screen for every quote date of the chain at once, as a backfill.

    Writes the tables ``top``, ``scored`` and ``flagged`` below ``out_dir`` (a
    new run folder by default), each split by ``as_of``, and returns the
    flagged rows: for each date those that :func:`option_spike_scan` gives.
    """
    out = out_dir or new_run_dir(spark, "option_spike_scan_by_day")
    chain, bars = _inputs(spark, base_dir)
    top = write_split(by_day.top_contracts(chain, bars), f"{out}/top", "as_of")
    scored = by_day.score_contracts(top, bars).select("as_of", *SCAN_COLUMNS, "candidate", "volume_spike", "flagged")
    scored = write_split(scored, f"{out}/scored", "as_of")
    return write_split(scored.where("flagged").select("as_of", *SCAN_COLUMNS), f"{out}/flagged", "as_of")


def spike_follow_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """What became of each flagged contract on its next quoted day."""
    flagged = option_spike_scan_by_day(spark, base_dir).select("as_of", "symbol", "last_price")
    return by_day.next_quotes(flagged, read_table(spark, base_dir, "option_chain"))


def option_notional(spark: SparkSession, base_dir: str, multiplier: int = 100) -> DataFrame:
    """Value of the shares behind each ticker's options per quote date: traded
    that day, held open, and traded in contracts that the screen flags.
    ``multiplier`` is the number of shares per contract."""
    chain, bars = _inputs(spark, base_dir)
    day = ["as_of", "ticker"]
    quotes = chain.distinct().withColumnRenamed("quote_date", "as_of").groupBy(*day).agg(
        F.coalesce(F.sum("volume"), F.lit(0)).alias("traded"), F.coalesce(F.sum("open_interest"), F.lit(0)).alias("open"))
    flagged = option_spike_scan_by_day(spark, base_dir).groupBy(*day).agg(F.sum("volume").alias("flagged"))
    priced = quotes.join(by_day.underlying_closes(bars, quotes), day).join(flagged, day, "left").fillna(0, ["flagged"])
    notional = {name: (F.col(name) * multiplier * F.col("close")).alias(f"{name}_notional") for name in ("traded", "open", "flagged")}
    return (priced.select(*day, "close", *notional.values())
            .withColumn("flagged_share", F.when(F.col("traded_notional") != 0, F.col("flagged_notional") / F.col("traded_notional"))))


def strike_band(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Calls quoted on ``as_of`` strictly inside 1.1 and 1.5 times the close,
    any expiry, values as quoted."""
    chain, bars = _inputs(spark, base_dir)
    calls = (chain.where((F.col("quote_date") == F.to_date(F.lit(str(as_of))))
                         & (F.col("side") == "call"))
             .transform(lambda df: one_per_key(df, ["symbol"])))
    closes = op.underlying_closes(bars, calls.select("ticker"), as_of)
    return (op.strike_band(calls.join(closes, "ticker"))
            .select("ticker", "expiry", "symbol", "strike", "close", "open_interest",
                    "volume", "last_price", "source_pos"))


def scan_universe(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Calls quoted on ``as_of`` with a calendar expiry, paired with their
    ticker's close; no strike filter."""
    chain, bars = _inputs(spark, base_dir)
    return _universe(spark, chain, bars, as_of).select(
        "ticker", "close", "expiry", "symbol", "strike", "open_interest", "volume",
        "last_price", "source_pos")


def top_open_interest(spark: SparkSession, base_dir: str, as_of=AS_OF,
                      n: int = op.TOP_N) -> DataFrame:
    """The ``n`` in-band calls with the largest open interest per ticker and expiry."""
    chain, bars = _inputs(spark, base_dir)
    band = op.strike_band(_universe(spark, chain, bars, as_of))
    return op.top_open_interest(band, n).select(
        "ticker", "expiry", "symbol", "strike", "open_interest", "source_pos",
        F.col("rank").cast("int").alias("rank"), "in_band")


def third_friday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly (third-Friday) expiry of the month of each distinct expiry."""
    chain = read_table(spark, base_dir, "option_chain")
    return (chain.select("expiry").distinct()
            .select("expiry", third_friday_col(F.col("expiry")).alias("third_friday"))
            .withColumn("is_monthly", F.col("expiry") == F.col("third_friday")))


def previous_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest Monday-to-Friday date strictly before each distinct bar date."""
    bars = read_table(spark, base_dir, "daily_bars")
    return (bars.select("trade_date").distinct()
            .select("trade_date", prev_weekday_col(F.col("trade_date")).alias("previous_weekday")))


def _chain_symbols(spark, base_dir) -> DataFrame:
    return read_table(spark, base_dir, "option_chain").select("symbol").distinct()


def trailing_history(spark: SparkSession, base_dir: str, as_of=AS_OF,
                     lookback: int = op.LOOKBACK, policy: str = "columnar") -> DataFrame:
    """Each option symbol's latest ``lookback`` weekday bars in the window
    before ``as_of``; ``pos`` 1 is the latest."""
    bars = read_table(spark, base_dir, "daily_bars")
    arrays = op.trailing_arrays(bars, _chain_symbols(spark, base_dir), as_of, lookback, policy)
    return arrays.select("symbol", F.posexplode("history").alias("p", "bar")).select(
        "symbol", F.col("bar.trade_date").alias("trade_date"),
        F.col("bar.volume").alias("volume"), (F.col("p") + 1).cast("int").alias("pos"))


def _symbol_stats(spark, base_dir, as_of) -> DataFrame:
    bars = read_table(spark, base_dir, "daily_bars")
    symbols = _chain_symbols(spark, base_dir)
    stats = op.history_stats(op.trailing_arrays(bars, symbols, as_of))
    return op.with_history_stats(symbols, stats)


def volume_median(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Exact median of each option symbol's trailing daily volumes."""
    return _symbol_stats(spark, base_dir, as_of).select(
        "symbol", F.col("n").cast("int").alias("n"), "median")


def volume_mad(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Unscaled median absolute deviation of each symbol's trailing volumes."""
    return _symbol_stats(spark, base_dir, as_of).select(
        "symbol", F.col("n").cast("int").alias("n"), "median", "mad")


def volume_percentile(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Nearest-rank 90th percentile of each symbol's trailing volumes."""
    return _symbol_stats(spark, base_dir, as_of).select(
        "symbol", F.col("n").cast("int").alias("n"), "p90")


def contract_history(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Trailing statistics of the top contracts only, keeping those without history."""
    chain, bars = _inputs(spark, base_dir)
    top = _top(spark, chain, bars, as_of).select("symbol")
    stats = op.history_stats(op.trailing_arrays(bars, top, as_of))
    return op.with_history_stats(top, stats).select(
        "symbol", F.col("n").cast("int").alias("n"), "median", "mad", "p90", "total")


def _quoted_stats(spark, base_dir, as_of) -> DataFrame:
    """Every symbol quoted on ``as_of`` (both sides) with its history statistics."""
    chain, bars = _inputs(spark, base_dir)
    quoted = op.quotes_on(chain, as_of, side=None)
    stats = op.history_stats(op.trailing_arrays(bars, quoted.select("symbol"), as_of))
    return op.with_history_stats(quoted, stats)


def dynamic_floor(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Liquidity floor per contract quoted on ``as_of``."""
    return _quoted_stats(spark, base_dir, as_of).select(
        "symbol", "open_interest", F.col("n").cast("int").alias("n"), "p90",
        op.dynamic_floor(F.col("n"), F.col("p90"), F.col("open_interest")).alias("floor"))


def robust_zscore(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Robust z-score of each quoted contract's volume against its history."""
    return _quoted_stats(spark, base_dir, as_of).select(
        "symbol", "volume", "median", "mad",
        op.robust_z(F.col("volume"), F.col("median"), F.col("mad")).alias("z"))


def spike_flags(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Candidate, volume-spike and flagged marks for every contract quoted on ``as_of``."""
    chain, bars = _inputs(spark, base_dir)
    quoted = op.quotes_on(chain, as_of, side=None)
    stats = op.history_stats(op.trailing_arrays(bars, quoted.select("symbol"), as_of))
    pc = op.previous_close_exact(bars, quoted.select("symbol"), as_of).drop("has_bar")
    scored = op.score(op.with_history_stats(quoted, stats).join(pc, "symbol", "left"))
    return scored.select("symbol", "candidate", "volume_spike", "flagged")


def previous_close(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Close on the weekday before ``as_of`` for every contract quoted on it."""
    chain, bars = _inputs(spark, base_dir)
    quoted = op.quotes_on(chain, as_of, side=None).select("symbol")
    return op.previous_close_exact(bars, quoted, as_of)


def volume_baseline_approx(spark: SparkSession, base_dir: str,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of every symbol's volumes over
    all its distinct bars.

    Copies are removed by a (symbol, trade_date) aggregation, then a second
    aggregation per symbol merges quantile sketches built on the map side,
    so a symbol holding a large share of the bars never lands whole in one
    task.  ``accuracy`` 10000 keeps the rank error near 0.01% of n.
    """
    bars = read_table(spark, base_dir, "daily_bars")
    distinct_bars = (bars.groupBy("symbol", "trade_date")
                     .agg(F.max("volume").alias("volume")))
    q = F.percentile_approx("volume", [0.5, 0.9], accuracy)
    return (distinct_bars.groupBy("symbol")
            .agg(F.count("volume").alias("n"), q.alias("q"))
            .select("symbol", "n",
                    F.col("q")[0].cast("bigint").alias("approx_median"),
                    F.col("q")[1].cast("bigint").alias("approx_p90")))
