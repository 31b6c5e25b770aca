"""Operators of the option-volume screen.

The screen takes one quote date (``as_of``) of the option chain, keeps
out-of-the-money monthly calls, ranks them by open interest per underlying
and expiry, and scores the top contracts' volume against their own trailing
daily history with robust statistics (median and MAD).

Plan shape: the chain is filtered on its quote date and side in the Parquet
scan; the bars table is filtered on its date window in the scan and reduced
to the symbols that are scored (semi join) before it is aggregated once per
symbol.  The per-symbol history is collected as a de-duplicated set (partial
aggregation on the map side, so a hot symbol never ships its copies), and
every statistic is a higher-order array expression over at most ``lookback``
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rows import one_per_key
from ledgerflow.functions.dates import as_date, is_weekday, previous_weekday
from ledgerflow.functions.stats import median_abs_deviation, nearest_rank, sorted_median

#: Screen settings: strike band as multiples of the close, contracts kept per
#: underlying and expiry, trailing lookback in bars, minimum history for the
#: percentile floor, the floor percentile, the open-interest fraction, the
#: hard floor, the MAD-to-z constant, the smallest MAD divisor and the
#: z-score threshold.
STRIKE_LOWER = 1.1
STRIKE_UPPER = 1.5
TOP_N = 10
LOOKBACK = 20
MIN_HISTORY = 10
FLOOR_PCT = 90.0
OI_FRACTION = 0.03
HARD_FLOOR = 10.0
MAD_Z = 0.6745
MAD_MIN = 1.0
Z_THRESHOLD = 3.5

CONTRACT_COLS = ["ticker", "expiry", "symbol", "strike", "open_interest", "volume",
                 "last_price", "source_pos"]


def quotes_on(chain: DataFrame, as_of, side: str | None = "call") -> DataFrame:
    """Contracts quoted on ``as_of`` (one row per symbol), nulls as 0.

    Rows equal in (quote_date, symbol) are copies, so one is kept per symbol.
    """
    cond = F.col("quote_date") == as_date(as_of)
    if side is not None:
        cond = cond & (F.col("side") == side)
    return (chain.where(cond)
            .select("ticker", "expiry", "side", "symbol", "strike",
                    F.coalesce("open_interest", F.lit(0)).alias("open_interest"),
                    F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume"),
                    F.coalesce("last_price", F.lit(0.0)).alias("last_price"),
                    "source_pos")
            .transform(lambda df: one_per_key(df, ["symbol"])))


def underlying_closes(bars: DataFrame, tickers: DataFrame, as_of) -> DataFrame:
    """Close of each ticker's latest bar dated before ``as_of``.

    ``tickers`` has one column ``ticker``; bars of other symbols are removed
    by a semi join before the aggregation.
    """
    t = tickers.select(F.col("ticker").alias("symbol")).distinct()
    return (bars.where(F.col("trade_date") < as_date(as_of))
            .join(t, "symbol", "left_semi")
            .groupBy("symbol")
            .agg(F.max_by("close", "trade_date").alias("close"))
            .withColumnRenamed("symbol", "ticker"))


def scan_universe(calls: DataFrame, closes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calls whose expiry is in the calendar, paired with their ticker's close.

    The calendar has at most ``months_ahead + 1`` rows by construction, so it
    is broadcast; the closes (one row per ticker) are left to adaptive
    execution, which broadcasts them once their measured size is small.
    """
    return (calls.join(F.broadcast(calendar), "expiry", "left_semi")
            .join(closes, "ticker"))


def strike_band(universe: DataFrame, lower: float = STRIKE_LOWER,
                upper: float = STRIKE_UPPER) -> DataFrame:
    """Keep ``lower * close < strike < upper * close`` as unrounded doubles."""
    return universe.where((F.col("strike") > F.lit(lower) * F.col("close"))
                          & (F.col("strike") < F.lit(upper) * F.col("close")))


def top_open_interest(band: DataFrame, n: int = TOP_N, listing: tuple[str, ...] = ("ticker", "expiry")) -> DataFrame:
    """Per ``listing``: the ``n`` largest open interests, ties by lower
    ``source_pos``, with a gap-free ``rank`` and the band count ``in_band``.

    Rank and count share one window (one shuffle and sort of the band), so
    the band is computed once; a (ticker, expiry) group holds one listing's
    strikes, a few hundred rows at most.
    """
    group = Window.partitionBy(*listing)
    w = group.orderBy(F.col("open_interest").desc(), F.col("source_pos").asc(), F.col("symbol").asc())
    return (band.withColumn("rank", F.row_number().over(w))
            .withColumn("in_band", F.count(F.lit(1)).over(group))
            .where(F.col("rank") <= n))


def history_window(bars: DataFrame, as_of, lookback: int = LOOKBACK,
                   policy: str = "columnar") -> DataFrame:
    """Bars eligible as trailing history for ``as_of`` under a vendor policy.

    ``columnar``: weekdays with ``as_of - max(30, 2L) < trade_date < as_of``.
    ``nested``: any day with ``as_of - 1 - 2L <= trade_date <= as_of - 1``.
    Null volumes count as 0.
    """
    d = as_date(as_of)
    if policy == "columnar":
        span = max(30, 2 * lookback)
        cond = ((F.col("trade_date") > F.date_sub(d, span))
                & (F.col("trade_date") < d) & is_weekday(F.col("trade_date")))
    elif policy == "nested":
        cond = ((F.col("trade_date") >= F.date_sub(d, 1 + 2 * lookback))
                & (F.col("trade_date") <= F.date_sub(d, 1)))
    else:
        raise ValueError(f"unknown history policy {policy!r}")
    return (bars.where(cond)
            .select("symbol", "trade_date",
                    F.coalesce("volume", F.lit(0)).cast("bigint").alias("volume")))


def trailing_arrays(bars: DataFrame, symbols: DataFrame, as_of, lookback: int = LOOKBACK,
                    policy: str = "columnar") -> DataFrame:
    """Per symbol, its latest ``lookback`` distinct bars as an array of
    ``struct(trade_date, volume)``, latest first.

    One aggregation per symbol: ``collect_set`` removes copied rows during
    the map-side partial aggregation, and the date window bounds each set.
    """
    eligible = history_window(bars, as_of, lookback, policy).join(
        symbols.select("symbol").distinct(), "symbol", "left_semi")
    return (eligible.groupBy("symbol")
            .agg(F.collect_set(F.struct("trade_date", "volume")).alias("bars"))
            .select("symbol",
                    F.slice(F.sort_array("bars", asc=False), 1, lookback).alias("history")))


def history_stats(arrays: DataFrame, pct: float = FLOOR_PCT, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """n, median, MAD, nearest-rank percentile and total of each history array."""
    vols = F.array_sort(F.transform("history", lambda b: b["volume"]))
    return (arrays
            .select(*keys, vols.alias("vols"))
            .select(*keys,
                    F.size("vols").alias("n"),
                    "vols",
                    sorted_median(F.col("vols")).alias("median"),
                    nearest_rank(F.col("vols"), pct).alias("p90"),
                    F.aggregate("vols", F.lit(0).cast("bigint"),
                                lambda acc, v: acc + v).alias("total"))
            .select(*keys, "n", "median",
                    median_abs_deviation(F.col("vols"), F.col("median")).alias("mad"),
                    "p90", "total"))


def with_history_stats(contracts: DataFrame, stats: DataFrame, keys: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Left-join statistics to contracts; no history gives n 0 and zeros."""
    return (contracts.join(stats, list(keys), "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("median", F.coalesce("median", F.lit(0.0)))
            .withColumn("mad", F.coalesce("mad", F.lit(0.0)))
            .withColumn("p90", F.coalesce("p90", F.lit(0.0)))
            .withColumn("total", F.coalesce("total", F.lit(0).cast("bigint"))))


def dynamic_floor(n, p90, open_interest, min_history: int = MIN_HISTORY,
                  oi_fraction: float = OI_FRACTION, hard_floor: float = HARD_FLOOR):
    """``max(p90 if n >= min_history else 0, oi_fraction * oi, hard_floor)``."""
    return F.greatest(F.when(n >= min_history, p90).otherwise(F.lit(0.0)),
                      open_interest * F.lit(oi_fraction), F.lit(hard_floor))


def robust_z(volume, median, mad):
    """``0.6745 * (volume - median) / max(mad, 1)``."""
    return F.lit(MAD_Z) * (volume - median) / F.greatest(mad, F.lit(MAD_MIN))


def previous_close_exact(bars: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """Each symbol's close dated exactly ``previous_weekday(as_of)``; 0.0 and
    ``has_bar`` false when there is none."""
    day = bars.where(F.col("trade_date") == previous_weekday(as_date(as_of)))
    closes = (day.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
              .groupBy("symbol").agg(F.first("close").alias("pc")))
    return (symbols.select("symbol").distinct().join(closes, "symbol", "left")
            .select("symbol", F.coalesce("pc", F.lit(0.0)).alias("previous_close"),
                    F.col("pc").isNotNull().alias("has_bar")))


def previous_close_latest(bars: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """Each symbol's close of its latest bar dated before ``as_of``; 0.0 when none."""
    latest = (bars.where(F.col("trade_date") < as_date(as_of))
              .join(symbols.select("symbol").distinct(), "symbol", "left_semi")
              .groupBy("symbol").agg(F.max_by("close", "trade_date").alias("pc")))
    return (symbols.select("symbol").distinct().join(latest, "symbol", "left")
            .select("symbol", F.coalesce("pc", F.lit(0.0)).alias("previous_close"),
                    F.col("pc").isNotNull().alias("has_bar")))


def score(contracts: DataFrame, z_threshold: float = Z_THRESHOLD) -> DataFrame:
    """Add ``floor``, ``z``, ``candidate``, ``volume_spike`` and ``flagged``.

    ``contracts`` carries volume, open_interest, last_price, previous_close
    and the history statistics.
    """
    return (contracts
            .withColumn("floor", dynamic_floor(F.col("n"), F.col("p90"), F.col("open_interest")))
            .withColumn("z", robust_z(F.col("volume"), F.col("median"), F.col("mad")))
            .withColumn("candidate", F.col("volume") >= F.col("floor"))
            .withColumn("volume_spike", F.col("candidate") & (F.col("z") > F.lit(z_threshold)))
            .withColumn("flagged", F.col("volume_spike")
                        & (F.col("last_price") > F.col("previous_close"))))
