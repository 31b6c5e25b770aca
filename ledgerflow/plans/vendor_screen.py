"""The option screen, and a comparison of the vendors, from raw responses.

Each job decodes the responses of ``screen_responses`` once into a table in
its run folder and works from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.dates import as_date, in_expiry_calendar, previous_weekday
from ledgerflow.operators import options as op
from ledgerflow.plans.options import AS_OF, SCAN_COLUMNS
from ledgerflow.session import new_run_dir
from ledgerflow.sources import feeds
from ledgerflow.sources.sinks import write_new
from ledgerflow.sources.tables import read_table
from ledgerflow.sources.vendor import COLUMNAR, NESTED

CONTRACT = ("shape", "symbol")

#: Failures after which nothing is known of a contract.  Others count as no data.
SKIPPING = ["auth", "rate_limit", "http_error"]


def decoded_responses(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    return write_new(feeds.decode_latest(read_table(spark, base_dir, "screen_responses")), f"{out}/responses")


def screened_feeds(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contracts, bars and closes of both vendors in one schema.  Also written
    as the tables ``contracts``, ``bars``, ``closes`` and ``errors``."""
    out = out_dir or new_run_dir(spark, "screened_feeds")
    decoded = decoded_responses(spark, base_dir, out)
    write_new(feeds.errors(decoded), f"{out}/errors")
    contracts, bars, closes = (write_new(feed(decoded), f"{out}/{feed.__name__}") for feed in (feeds.contracts, feeds.bars, feeds.closes))
    return contracts.unionByName(bars).unionByName(closes)


def vendor_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both vendors' values for every option contract that one of them lists."""
    return feeds.reconcile(decoded_responses(spark, base_dir, new_run_dir(spark, "vendor_reconciliation")))


def top_contracts(decoded: DataFrame, as_of: str) -> DataFrame:
    """The contracts that each vendor's answers put into the screen."""
    listed = feeds.contracts(decoded).where((F.col("trade_date") == as_date(as_of))
                                            & in_expiry_calendar(F.col("expiry"), as_date(as_of)))
    # A symbol repeated in a chain counts where it stands first; unknown ones are all different.
    known = F.when(F.col("symbol") != "?", F.col("symbol")).otherwise(F.concat(F.lit("?"), F.col("pos").cast("string")))
    first = listed.groupBy("shape", "ticker", "expiry", known.alias("_known")).agg(
        F.min(F.struct("pos", "symbol", "strike", "open_interest", "volume", "price")).alias("c"))
    rows = first.select("shape", "ticker", "expiry", "c.symbol", "c.strike", "c.open_interest", "c.volume",
                        F.col("c.price").alias("last_price"), F.col("c.pos").alias("source_pos"))
    return op.top_open_interest(op.strike_band(rows.join(feeds.share_closes(decoded), ["shape", "ticker"])),
                                listing=("shape", "ticker", "expiry"))


def skipped_contracts(top: DataFrame, decoded: DataFrame, as_of: str) -> DataFrame:
    """Top contracts without a symbol, or whose own responses failed."""
    day_before = (F.col("endpoint") == "option_quote") & (F.col("trade_date") == previous_weekday(as_date(as_of)))
    asked_now = F.col("endpoint").isin("bars", "option_prev") & (F.col("trade_date") == as_date(as_of))
    needed = F.when(F.col("shape") == COLUMNAR, day_before).otherwise(asked_now)
    failed = (decoded.where(needed & F.col("outcome").isin(SKIPPING)).groupBy(*CONTRACT)
              .agg(F.min(F.struct("endpoint", "response_id", "outcome", "message")).alias("why")))
    return (top.join(failed, list(CONTRACT), "left").where("why is not null or coalesce(symbol, '?') = '?'")
            .select(F.lit("skipped_contract").alias("error"), "shape", "why.endpoint", "ticker", "expiry", "symbol", "source_pos",
                    as_date(as_of).alias("trade_date"), F.lit(None).cast("int").alias("page"), "why.response_id",
                    F.coalesce("why.outcome", F.lit("no_symbol")).alias("outcome"), "why.message"))


def contract_histories(decoded: DataFrame, contracts: DataFrame, as_of: str) -> DataFrame:
    """``history`` (latest first) and ``previous_close`` of each contract.

    The columnar vendor dates its volumes, so they obey the screen's window;
    the nested one lists undated bars from the latest on.
    """
    wanted = contracts.select(*CONTRACT).distinct()
    bars = feeds.bars(decoded).join(wanted, list(CONTRACT), "left_semi")
    dated = op.history_window(bars.where(F.col("shape") == COLUMNAR), as_of)
    dated = dated.select(F.lit(COLUMNAR).alias("shape"), "symbol", F.struct(F.unix_date("trade_date").alias("place"), "volume").alias("bar"))
    listed = bars.where((F.col("shape") == NESTED) & (F.col("trade_date") == as_date(as_of)) & (F.col("pos") < op.LOOKBACK))
    listed = listed.select("shape", "symbol", F.struct((-F.col("pos")).alias("place"), "volume").alias("bar"))
    histories = (dated.unionByName(listed).groupBy(*CONTRACT).agg(F.collect_list("bar").alias("bars"))
                 .select(*CONTRACT, F.slice(F.sort_array("bars", asc=False), 1, op.LOOKBACK).alias("history")))
    day = F.when(F.col("shape") == COLUMNAR, previous_weekday(as_date(as_of))).otherwise(as_date(as_of))
    closes = (feeds.closes(decoded).where(F.col("endpoint").isin("option_quote", "option_prev") & (F.col("trade_date") == day))
              .join(wanted, list(CONTRACT), "left_semi")
              .groupBy(*CONTRACT).agg(F.max_by("price", "response_id").alias("previous_close")))
    return wanted.join(histories, list(CONTRACT), "left").join(closes, list(CONTRACT), "left")


def vendor_spike_scan(spark: SparkSession, base_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    """The option screen as each vendor's answers alone would give it.

    A contract whose own requests failed is left out and reported; one that
    is merely without data is scored without history.  Writes ``scored`` and
    ``errors`` (failed responses and chains, tickers without a close, skipped
    contracts) below ``out_dir``, and returns the flagged contracts.
    """
    out = out_dir or new_run_dir(spark, "vendor_spike_scan")
    decoded = decoded_responses(spark, base_dir, out)
    top = write_new(top_contracts(decoded, as_of), f"{out}/top")
    skipped = write_new(skipped_contracts(top, decoded, as_of), f"{out}/skipped")
    write_new(feeds.errors(decoded).unionByName(skipped.drop("source_pos")), f"{out}/errors")
    kept = top.join(skipped, ["shape", "ticker", "expiry", "source_pos"], "left_anti")
    trailing = contract_histories(decoded, kept, as_of)
    no_bars = F.array().cast(trailing.schema["history"].dataType)
    stats = op.history_stats(trailing.withColumn("history", F.coalesce("history", no_bars)), keys=(*CONTRACT, "previous_close"))
    scored = op.with_history_stats(kept, stats, keys=CONTRACT)
    scored = op.score(scored.withColumn("previous_close", F.coalesce("previous_close", F.lit(0.0)))).withColumnRenamed("n", "history_days")
    scored = write_new(scored.select("shape", *SCAN_COLUMNS, "candidate", "volume_spike", "flagged"), f"{out}/scored")
    return scored.where("flagged").select("shape", *SCAN_COLUMNS)
