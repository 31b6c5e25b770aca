"""Landed market-data vendor responses: triage, chains, closes and bars.

One row per raw HTTP response (``vendor_responses``).  Two payload shapes
are supported behind one contract schema:

* ``columnar`` -- parallel arrays, ``{s, errmsg, optionSymbol[], strike[],
  openInterest[], volume[], last[], prevClose[]}``;
* ``nested`` -- ``{status, error, next_url, results[]}`` with chain items
  ``{details{ticker, strike_price}, open_interest, day{volume, close}}`` and
  bar items ``{v, c}``; chains come in pages.

Bodies are decoded once with declared schemas (``from_json``), arrays are
zipped or exploded with built-in generators, and every failure is returned
as a row of an error table instead of stopping the job.  Counts are read as
text so that ``"12.0"`` converts while ``"12.5"`` becomes 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.json import json_object
from ledgerflow.functions.rows import with_value

COLUMNAR, NESTED = "columnar", "nested"
#: Provider names (trimmed, lower case) of the two payload shapes.
PROVIDER_SHAPES = {"marketdata": COLUMNAR, "polygon": NESTED}
#: Accepted HTTP statuses per shape.
ACCEPTED = {COLUMNAR: [200, 203], NESTED: [200]}

PROBE_SCHEMA = "s: string, errmsg: string, status: string, error: string"
COLUMNAR_SCHEMA = ("s string, errmsg string, prevClose array<double>, last array<double>, "
                   "optionSymbol array<string>, strike array<double>, "
                   "openInterest array<string>, volume array<string>")
NESTED_SCHEMA = ("status string, error string, next_url string, results array<struct<"
                 "details: struct<ticker: string, strike_price: double>, open_interest: string, "
                 "day: struct<volume: string, close: double>, v: string, c: double>>")

CONTRACT_COLUMNS = ["ticker", "expiry", "pos", "symbol", "strike", "open_interest",
                    "volume", "last_price"]


def whole_count(text: Column) -> Column:
    """A count given as a JSON number or string: its value when it is a whole
    number, else 0 (null and missing included)."""
    d = text.try_cast("double")
    return F.when(d.isNotNull() & (d == F.floor(d)) & ~F.isnan(d), d.cast("bigint")).otherwise(
        F.lit(0).cast("bigint"))


def shape_of(provider: Column) -> Column:
    p = F.lower(F.trim(provider))
    expr = None
    for name, shape in PROVIDER_SHAPES.items():
        expr = F.when(p == name, F.lit(shape)) if expr is None else expr.when(p == name, F.lit(shape))
    return expr


def triage(responses: DataFrame) -> DataFrame:
    """Add ``shape``, ``outcome`` and ``message`` to every response.

    Outcome, first rule that holds: unknown provider -> ``bad_provider``;
    401 (columnar) or 403 -> ``auth``; 429 -> ``rate_limit``; a status the
    shape does not accept -> ``http_error``; a body that is not a JSON object
    or that reports an error -> ``api_error``; columnar ``no_data`` ->
    ``no_data``; else ``ok``.
    """
    probe = json_object(F.col("body"), PROBE_SCHEMA)
    df = with_value(responses.withColumn("shape", shape_of(F.col("provider"))), "_p", probe)
    is_object = F.col("_p").isNotNull()
    st = F.col("http_status")
    columnar = F.col("shape") == COLUMNAR
    nested = F.col("shape") == NESTED
    accepted = (F.when(columnar, st.isin(ACCEPTED[COLUMNAR]))
                .otherwise(st.isin(ACCEPTED[NESTED])))
    outcome = (F.when(F.col("shape").isNull(), F.lit("bad_provider"))
               .when((columnar & (st == 401)) | (st == 403), F.lit("auth"))
               .when(st == 429, F.lit("rate_limit"))
               .when(~accepted, F.lit("http_error"))
               .when(~F.coalesce(is_object, F.lit(False)), F.lit("api_error"))
               .when(columnar & F.coalesce(F.lower(F.col("_p.s")) == "error", F.lit(False)),
                     F.lit("api_error"))
               .when(nested & F.coalesce(F.lower(F.col("_p.status")) == "error", F.lit(False)),
                     F.lit("api_error"))
               .when(columnar & F.coalesce(F.col("_p.s") == "no_data", F.lit(False)),
                     F.lit("no_data"))
               .otherwise(F.lit("ok")))
    message = F.when(is_object, F.coalesce(F.col("_p.errmsg"), F.col("_p.error")))
    return (df.withColumn("outcome", outcome).withColumn("message", message).drop("_p"))


def failures(triaged: DataFrame) -> DataFrame:
    """Error-table rows of responses that are not usable."""
    return triaged.where(~F.col("outcome").isin("ok", "no_data")).select(
        "response_id", "provider", "endpoint", "ticker", "http_status", "outcome", "message")


def open_interest(value: Column) -> Column:
    """A whole number that fits the column, else 0."""
    return F.coalesce(whole_count(value).try_cast("int"), F.lit(0)).alias("open_interest")


# --- chains --------------------------------------------------------------------

def chain_columnar(triaged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Zip columnar chain responses into contract rows.

    Returns ``(contracts, errors)``.  Responses missing the symbol, strike or
    open-interest array give no rows and an error row; a missing volume or
    last array, or a null element, gives 0.  Rows run to the length of the
    symbol array.
    """
    chains = triaged.where((F.col("endpoint") == "chain") & (F.col("shape") == COLUMNAR) & (F.col("outcome") == "ok"))
    chains = with_value(chains, "_b", F.from_json("body", COLUMNAR_SCHEMA))
    complete = (F.col("_b.optionSymbol").isNotNull() & F.col("_b.strike").isNotNull()
                & F.col("_b.openInterest").isNotNull())
    errors = chains.where(~complete).select(
        "response_id", "provider", "endpoint", "ticker", "http_status",
        F.lit("missing_array").alias("outcome"),
        F.lit("optionSymbol, strike and openInterest are required").alias("message"))
    rows = (chains.where(complete)
            .select("response_id", "ticker", "expiry", "_b",
                    F.posexplode("_b.optionSymbol").alias("pos", "symbol")))
    i = F.col("pos")
    contracts = rows.select(
        "response_id", "ticker", "expiry", i.cast("int").alias("pos"), "symbol",
        F.get(F.col("_b.strike"), i).alias("strike"),
        open_interest(F.get(F.col("_b.openInterest"), i)),
        whole_count(F.get(F.col("_b.volume"), i)).alias("volume"),
        F.coalesce(F.get(F.col("_b.last"), i), F.lit(0.0)).alias("last_price"))
    return contracts, errors


def chain_pages(triaged: DataFrame) -> DataFrame:
    """Nested chain responses with their chain's completeness.

    Adds ``failed`` (some page of the ``(ticker, expiry)`` chain is not
    ``ok``), ``results`` (the page's result count) and ``first_pos`` (results
    on earlier pages).  Chains hold a handful of pages, so the per-chain
    windows stay small.
    """
    pages = with_value(triaged.where((F.col("endpoint") == "chain") & (F.col("shape") == NESTED)),
                       "_b", F.from_json("body", NESTED_SCHEMA))
    chain = Window.partitionBy("ticker", "expiry")
    ordered = chain.orderBy("page", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    n = F.coalesce(F.size("_b.results"), F.lit(0))
    n = F.when(n < 0, 0).otherwise(n)
    return (pages
            .withColumn("failed", F.max((F.col("outcome") != "ok").cast("int")).over(chain) > 0)
            .withColumn("results", n.cast("int"))
            .withColumn("first_pos", F.coalesce(F.sum("results").over(ordered), F.lit(0))))


def chain_pages_union(triaged: DataFrame) -> DataFrame:
    """One row per complete chain and page with its result count; a failed
    chain appears once with ``failed`` true and no page."""
    pages = chain_pages(triaged)
    ok_pages = pages.where(~F.col("failed")).select(
        "ticker", "expiry", "page", "results", F.lit(False).alias("failed"))
    failed = (pages.where(F.col("failed")).select("ticker", "expiry").distinct()
              .select("ticker", "expiry", F.lit(None).cast("int").alias("page"),
                      F.lit(None).cast("int").alias("results"), F.lit(True).alias("failed")))
    return ok_pages.unionByName(failed)


def chain_nested(triaged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten complete nested chains into contract rows, pages in order.

    Returns ``(contracts, errors)`` with one error row per failed chain.
    ``pos`` counts from 0 across pages.  A missing symbol becomes ``?`` and
    missing numbers 0; duplicates are kept.
    """
    pages = chain_pages(triaged)
    errors = (pages.where(F.col("failed")).groupBy("ticker", "expiry")
              .agg(F.min("response_id").alias("response_id"),
                   F.first("provider").alias("provider"))
              .select("response_id", "provider", F.lit("chain").alias("endpoint"), "ticker",
                      F.lit(None).cast("int").alias("http_status"),
                      F.lit("failed_chain").alias("outcome"),
                      F.concat(F.lit("a page of the chain failed, expiry "),
                               F.col("expiry").cast("string")).alias("message")))
    items = (pages.where(~F.col("failed"))
             .select("response_id", "ticker", "expiry", "first_pos",
                     F.posexplode("_b.results").alias("i", "r")))
    contracts = items.select(
        "response_id", "ticker", "expiry",
        (F.col("first_pos") + F.col("i")).cast("int").alias("pos"),
        F.coalesce(F.col("r.details.ticker"), F.lit("?")).alias("symbol"),
        F.coalesce(F.col("r.details.strike_price"), F.lit(0.0)).alias("strike"),
        open_interest(F.col("r.open_interest")),
        whole_count(F.col("r.day.volume")).alias("volume"),
        F.coalesce(F.col("r.day.close"), F.lit(0.0)).alias("last_price"))
    return contracts, errors


def provider_normalize(triaged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chain contracts of both shapes in one schema, with ``shape``; returns
    ``(contracts, errors)`` where errors include unknown providers."""
    col_rows, col_err = chain_columnar(triaged)
    nest_rows, nest_err = chain_nested(triaged)
    cols = ["response_id", "shape"] + CONTRACT_COLUMNS
    contracts = (col_rows.withColumn("shape", F.lit(COLUMNAR)).select(*cols)
                 .unionByName(nest_rows.withColumn("shape", F.lit(NESTED)).select(*cols)))
    unknown = (triaged.where((F.col("endpoint") == "chain") & F.col("shape").isNull())
               .select("response_id", "provider", "endpoint", "ticker", "http_status",
                       "outcome", F.lit("unknown provider").alias("message")))
    return contracts, unknown.unionByName(col_err).unionByName(nest_err)


# --- closes and bars -----------------------------------------------------------

def underlying_close(triaged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each ticker's last close from ``stock_quote`` (columnar: ``prevClose[0]``,
    else ``last[0]``) or ``prev_close`` (nested: ``results[0].c``) responses.

    The latest ``fetched_at`` (then highest ``response_id``) usable response
    with a value wins.  Returns ``(closes, errors)``; every ticker with such
    responses but no close gets an error row.
    """
    quotes = triaged.where(
        ((F.col("endpoint") == "stock_quote") & (F.col("shape") == COLUMNAR))
        | ((F.col("endpoint") == "prev_close") & (F.col("shape") == NESTED)))
    col_b = F.from_json("body", COLUMNAR_SCHEMA)
    nest_b = F.from_json("body", NESTED_SCHEMA)
    prev = col_b["prevClose"]
    columnar_close = F.when(F.coalesce(F.size(prev), F.lit(-1)) > 0, F.get(prev, 0)).otherwise(
        F.get(col_b["last"], 0))
    close = F.when(F.col("outcome") != "ok", F.lit(None).cast("double")).when(
        F.col("shape") == COLUMNAR, columnar_close).otherwise(F.get(nest_b["results"], 0)["c"])
    with_close = quotes.withColumn("close", close)
    best = (with_close.where(F.col("close").isNotNull()).groupBy("ticker")
            .agg(F.max_by(F.struct("close", "response_id"),
                          F.struct("fetched_at", "response_id")).alias("b"))
            .select("ticker", "b.close", "b.response_id"))
    errors = (with_close.select("ticker").distinct().join(best, "ticker", "left_anti")
              .select(F.lit(None).cast("bigint").alias("response_id"),
                      F.lit(None).cast("string").alias("provider"),
                      F.lit("close").alias("endpoint"), "ticker",
                      F.lit(None).cast("int").alias("http_status"),
                      F.lit("no_close").alias("outcome"),
                      F.lit("no usable close response").alias("message")))
    return best, errors


def volume_bars(triaged: DataFrame) -> DataFrame:
    """Daily option volumes: columnar ``option_quote`` days (``volume[0]``,
    ``obs`` null) and nested ``bars`` lists (one row per element, ``obs``
    from 0, date unknown).  Only ``ok`` responses count; a missing, null or
    empty volume array gives no row; a null volume in it is 0."""
    usable = triaged.where(F.col("outcome") == "ok")
    quotes = usable.where((F.col("endpoint") == "option_quote") & (F.col("shape") == COLUMNAR))
    vol = F.from_json("body", COLUMNAR_SCHEMA)["volume"]
    day_rows = (quotes.withColumn("_v", vol)
                .where(F.size("_v") > 0)
                .select("symbol", "trade_date", F.lit(None).cast("int").alias("obs"),
                        whole_count(F.get(F.col("_v"), 0)).alias("volume"), "response_id"))
    bars = usable.where((F.col("endpoint") == "bars") & (F.col("shape") == NESTED))
    bar_rows = (bars.select("symbol", "response_id",
                            F.posexplode(F.from_json("body", NESTED_SCHEMA)["results"])
                            .alias("obs", "r"))
                .select("symbol", F.lit(None).cast("date").alias("trade_date"),
                        F.col("obs").cast("int").alias("obs"),
                        whole_count(F.col("r.v")).alias("volume"), "response_id"))
    return day_rows.unionByName(bar_rows)
