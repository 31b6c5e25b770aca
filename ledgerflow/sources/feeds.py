"""Contracts, closes and bars from the raw answers of both vendors.

Every response body is decoded once, into a row without the body
(:func:`decode_latest`).  Store those rows: the feeds, their errors and all
screens and audits derive from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.rows import with_value
from ledgerflow.sources.vendor import COLUMNAR, COLUMNAR_SCHEMA, NESTED, NESTED_SCHEMA, open_interest, triage, whole_count

#: What makes two responses answers to one request; nulls are equal.
REQUEST = ["shape", "endpoint", "ticker", "expiry", "symbol", "trade_date", "page"]
CHAIN = ["shape", "ticker", "expiry", "trade_date"]
FEED_COLUMNS = ["feed", "shape", "endpoint", "response_id", "ticker", "expiry", "symbol", "trade_date", "pos", "strike",
                "open_interest", "volume", "price"]
ERROR_COLUMNS = ["error", "shape", "endpoint", "ticker", "expiry", "symbol", "trade_date", "page", "response_id", "outcome", "message"]
USABLE = ["ok", "no_data"]


def latest_responses(triaged: DataFrame) -> DataFrame:
    """Of repeated requests, only the latest response, by ``fetched_at``, then
    ``response_id``.  Their numbers are compared, not their bodies."""
    latest = (triaged.groupBy(*REQUEST).agg(F.max(F.struct("fetched_at", "response_id")).alias("latest"))
              .select("latest.response_id"))
    return triaged.join(latest, "response_id", "left_semi")


def item(pos: Column, symbol: Column, strike: Column, interest: Column, volume: Column, price: Column) -> Column:
    return F.struct(pos.cast("int").alias("pos"), symbol.cast("string").alias("symbol"), strike.cast("double").alias("strike"),
                    interest.cast("int").alias("open_interest"), volume.alias("volume"), price.cast("double").alias("price"))


def decode_latest(responses: DataFrame) -> DataFrame:
    """One row per latest response: its request, outcome and message, ``price``
    (the close it gives, if any) and ``items``, the contracts or volumes it
    lists; null for a usable chain that lacks a required list."""
    latest = latest_responses(triage(responses))
    body = F.when(F.col("outcome") == "ok", F.from_json("body", f"{COLUMNAR_SCHEMA}, {NESTED_SCHEMA}"))
    nothing, first = F.lit(None), F.lit(0)
    listed = (F.col("_b.optionSymbol").isNotNull() & F.col("_b.strike").isNotNull() & F.col("_b.openInterest").isNotNull())
    columnar_chain = F.when(listed, F.transform("_b.optionSymbol", lambda symbol, i: item(
        i, symbol, F.get(F.col("_b.strike"), i), open_interest(F.get(F.col("_b.openInterest"), i)),
        whole_count(F.get(F.col("_b.volume"), i)), F.coalesce(F.get(F.col("_b.last"), i), F.lit(0.0)))))
    results = F.coalesce("_b.results", F.from_json(F.lit("[]"), "array<struct<details: struct<ticker: string, strike_price: double>, "
                                                  "open_interest: string, day: struct<volume: string, close: double>, v: string, c: double>>"))
    nested_chain = F.transform(results, lambda r, i: item(
        i, F.coalesce(r["details"]["ticker"], F.lit("?")), F.coalesce(r["details"]["strike_price"], F.lit(0.0)),
        open_interest(r["open_interest"]), whole_count(r["day"]["volume"]), F.coalesce(r["day"]["close"], F.lit(0.0))))
    quote = F.transform(F.slice(F.coalesce("_b.volume", F.array().cast("array<string>")), 1, 1),
                        lambda volume: item(first, nothing, nothing, nothing, whole_count(volume), nothing))
    bars = F.transform(results, lambda r, i: item(i, nothing, nothing, nothing, whole_count(r["v"]), nothing))

    asked = F.concat_ws(" ", "shape", "endpoint")
    items = (F.when(asked == f"{COLUMNAR} chain", columnar_chain).when(asked == f"{NESTED} chain", nested_chain)
             .when(asked == f"{COLUMNAR} option_quote", quote).when(asked == f"{NESTED} bars", bars))
    last = F.get(F.col("_b.last"), first)
    price = (F.when(asked == f"{COLUMNAR} stock_quote",
                    F.when(F.size("_b.prevClose") > 0, F.get(F.col("_b.prevClose"), first)).otherwise(last))
             .when(asked == f"{COLUMNAR} option_quote", last)
             .when(asked.isin(f"{NESTED} prev_close", f"{NESTED} option_prev"), F.get(F.col("_b.results"), first)["c"]))
    return with_value(latest, "_b", body).select("response_id", "fetched_at", *REQUEST, "outcome", "message", items.alias("items"),
                                                 price.alias("price"))


def chains(decoded: DataFrame) -> DataFrame:
    """Chain responses with ``failed``, whether any page of the chain is
    missing, and ``before``, the contracts on earlier pages."""
    chain = Window.partitionBy(*CHAIN)
    earlier = chain.orderBy("page", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    broken = ~F.col("outcome").isin(USABLE) | ((F.col("outcome") == "ok") & F.col("items").isNull())
    return (decoded.where((F.col("endpoint") == "chain") & F.col("shape").isNotNull())
            .withColumn("failed", F.max(broken).over(chain))
            .withColumn("before", F.coalesce(F.sum(F.coalesce(F.size("items"), F.lit(0))).over(earlier), F.lit(0))))


def contracts(decoded: DataFrame) -> DataFrame:
    """One row per listed contract of complete chains, numbered over pages."""
    rows = chains(decoded).where("not failed and items is not null").withColumn("item", F.explode("items"))
    return rows.select(F.lit("contract").alias("feed"), *CHAIN[:2], "endpoint", "response_id", "expiry", "trade_date",
                       (F.col("before") + F.col("item.pos")).cast("int").alias("pos"),
                       *[F.col(f"item.{name}").alias(name) for name in ("symbol", "strike", "open_interest", "volume", "price")]
                       ).select(FEED_COLUMNS)


def bars(decoded: DataFrame) -> DataFrame:
    """One row per daily volume of an option."""
    rows = decoded.where(F.col("endpoint").isin("option_quote", "bars")).withColumn("item", F.explode("items"))
    return (rows.withColumn("price", F.lit(None).cast("double"))
            .select(F.lit("bar").alias("feed"), *REQUEST[:-1], "response_id", "price",
                    *[F.col(f"item.{name}").alias(name) for name in ("pos", "strike", "open_interest", "volume")]).select(FEED_COLUMNS))


def closes(decoded: DataFrame) -> DataFrame:
    """One row per response that gives a price of a share or an option."""
    return (decoded.where("price is not null")
            .select(F.lit("close").alias("feed"), *REQUEST[:-1], "response_id", "price", F.lit(0).alias("pos"),
                    F.lit(None).cast("double").alias("strike"), F.lit(None).cast("int").alias("open_interest"),
                    F.lit(None).cast("bigint").alias("volume")).select(FEED_COLUMNS))


def share_closes(decoded: DataFrame) -> DataFrame:
    """The latest close of each ticker at each vendor."""
    return (decoded.where(F.col("endpoint").isin("stock_quote", "prev_close") & (F.col("outcome") == "ok"))
            .groupBy("shape", "ticker").agg(F.max_by("price", F.struct("fetched_at", "response_id")).alias("close"))
            .where("close is not null"))


def errors(decoded: DataFrame) -> DataFrame:
    """A row per failed response, per failed chain and per ticker that has no
    close at a vendor."""
    nothing = {name: F.lit(None) for name in ERROR_COLUMNS}
    failed = decoded.where(~F.col("outcome").isin(USABLE)).withColumn("error", F.lit("failed_response")).select(ERROR_COLUMNS)
    broken = (chains(decoded).where("failed").groupBy(*CHAIN).agg(F.min("response_id").alias("response_id"))
              .withColumns({name: value for name, value in nothing.items() if name not in [*CHAIN, "response_id"]})
              .withColumns({"error": F.lit("failed_chain"), "endpoint": F.lit("chain")}).select(ERROR_COLUMNS))
    tickers = decoded.where("shape is not null").select("shape", "ticker").distinct()
    unpriced = (tickers.join(share_closes(decoded), ["shape", "ticker"], "left_anti")
                .withColumns({name: value for name, value in nothing.items() if name not in ("shape", "ticker")})
                .withColumn("error", F.lit("no_close")).select(ERROR_COLUMNS))
    return failed.unionByName(broken).unionByName(unpriced)


def reconcile(decoded: DataFrame) -> DataFrame:
    """What both vendors list for each contract, side by side.

    ``status`` is ``equal`` or ``different`` when both list it; else
    ``missing``, or ``unanswered`` when the other vendor's chain failed or was
    never answered.  Both lists are grouped together, not joined.
    """
    key, values = ["ticker", "expiry", "trade_date", "symbol"], ["strike", "open_interest", "volume", "price"]

    def of(shape: str, value: Column) -> Column:
        return F.when(F.col("shape") == shape, value)

    sides = (contracts(decoded).where("symbol <> '?'").groupBy(*key)
             .agg(*[F.min(of(shape, F.struct("pos", *values))).alias(shape) for shape in (COLUMNAR, NESTED)]))
    answered = (chains(decoded).where("not failed").groupBy(*CHAIN[1:])
                .agg(*[F.max(of(shape, F.lit(True))).alias(f"{shape}_answered") for shape in (COLUMNAR, NESTED)]))
    same_chain = F.lit(True)
    for name in CHAIN[1:]:
        same_chain = same_chain & sides[name].eqNullSafe(answered[name])
    both = F.col(COLUMNAR).isNotNull() & F.col(NESTED).isNotNull()
    equal = F.lit(True)
    for value in values:
        equal = equal & F.col(f"{COLUMNAR}.{value}").eqNullSafe(F.col(f"{NESTED}.{value}"))
    status = (F.when(both, F.when(equal, "equal").otherwise("different"))
              .when(F.col(f"{COLUMNAR}_answered") & F.col(f"{NESTED}_answered"), "missing").otherwise("unanswered"))
    return sides.join(answered, same_chain, "left").select(
        *[sides[name] for name in key], status.alias("status"),
        *[F.col(f"{shape}.{value}").alias(f"{shape}_{value}") for value in values for shape in (COLUMNAR, NESTED)])
