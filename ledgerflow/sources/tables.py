"""Declared schemas for the input tables and a reader that applies them.

Schemas are never inferred: a declared schema keeps plans stable and lets
the Parquet reader prune columns before any row is decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw answers of market-data vendors.
RESPONSES = ("response_id bigint, provider string, endpoint string, ticker string, symbol string, expiry date, "
             "trade_date date, page int, http_status int, body string, fetched_at timestamp")

SCHEMAS = {
    # keyed logs, landed in the shape of a Kafka topic
    "txn_log": "key string, value binary, topic string, partition int, offset bigint, ts timestamp",
    "merchant_event_log": "key string, value string, partition int, offset bigint, ts timestamp",
    "merchant_changelog": "key string, value string, partition int, offset bigint, ts timestamp",
    "text_log": "key string, value string, partition int, offset bigint, ts timestamp",
    "lookup_outages": ("outage_id bigint, merchant_id string, starts_at timestamp, ends_at timestamp, "
                       "http_status int, failed_calls int"),
    # typed ledger queue
    "ledger_events": "seq bigint, account_id string, event_type string, value double, ts timestamp",
    # market data
    "option_chain": ("quote_date date, ticker string, expiry date, side string, symbol string, "
                     "strike double, open_interest int, volume bigint, last_price double, "
                     "source_pos bigint"),
    "daily_bars": "symbol string, trade_date date, volume bigint, close double",
    "vendor_responses": RESPONSES,
    "screen_responses": RESPONSES,
    # order tables used by the container and sequence jobs
    "orders": None,
    "lineitem": None,
    "customer": None,
    "documents": None,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``base_dir`` with its declared schema."""
    reader = spark.read
    ddl = SCHEMAS.get(name)
    if ddl:
        reader = reader.schema(ddl)
    return reader.parquet(table_path(base_dir, name))
