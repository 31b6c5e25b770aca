"""Vendor-feed jobs over ``vendor_responses``.

Jobs that have an error table write it below ``out_dir`` (a fresh run
folder in the shared work folder by default) and return their good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import new_run_dir
from ledgerflow.sources import vendor as vd
from ledgerflow.sources.tables import read_table


def _triaged(spark: SparkSession, base_dir: str) -> DataFrame:
    return vd.triage(read_table(spark, base_dir, "vendor_responses"))


def _write_errors(spark: SparkSession, errors: DataFrame, job: str, out_dir: str | None) -> None:
    path = (out_dir or new_run_dir(spark, job)) + "/errors"
    errors.write.mode("overwrite").parquet(path)


def response_triage(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Shape, outcome and message of every landed response; failures are
    also written to the error table."""
    t = _triaged(spark, base_dir)
    _write_errors(spark, vd.failures(t), "response_triage", out_dir)
    return t.select("response_id", "shape", "endpoint", "outcome", "message")


def chain_columnar(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contract rows zipped from columnar chain responses."""
    rows, errors = vd.chain_columnar(_triaged(spark, base_dir))
    _write_errors(spark, errors, "chain_columnar", out_dir)
    return rows


def chain_nested(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Contract rows flattened from complete nested chains, pages in order."""
    rows, errors = vd.chain_nested(_triaged(spark, base_dir))
    _write_errors(spark, errors, "chain_nested", out_dir)
    return rows.drop("response_id")


def chain_pages_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of complete nested chains, and one row per failed chain."""
    return vd.chain_pages_union(_triaged(spark, base_dir))


def provider_normalize(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chain contracts of both vendor shapes in one schema."""
    rows, errors = vd.provider_normalize(_triaged(spark, base_dir))
    _write_errors(spark, errors, "provider_normalize", out_dir)
    return rows


def underlying_close(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each ticker's last close from quote responses."""
    rows, errors = vd.underlying_close(_triaged(spark, base_dir))
    _write_errors(spark, errors, "underlying_close", out_dir)
    return rows


def volume_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily option volumes from per-day quotes and bar lists."""
    return vd.volume_bars(_triaged(spark, base_dir))
