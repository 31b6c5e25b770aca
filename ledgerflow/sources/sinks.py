"""Table sinks: Parquet folders written with dynamic partition overwrite,
so re-running a job for the same partition value replaces exactly that
partition and nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def read_back(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_day(df: DataFrame, path: str, day_col: str, day: str) -> DataFrame:
    """Write ``df`` (which carries ``day_col`` = ``day``) as partition
    ``day`` of the table at ``path`` and return that partition read back
    with ``df``'s schema, so an empty partition reads as an empty table."""
    write_partitioned(df, path, [day_col])
    return (df.sparkSession.read.schema(df.schema).parquet(path)
            .where(F.col(day_col) == day))


def write_split(df: DataFrame, path: str, by: str) -> DataFrame:
    """Write ``df`` as a table split by the column ``by``, and return it read
    back.  Values of ``by`` that the table already has are replaced.  Rows of
    one value are brought together first, so that it gets few files."""
    write_partitioned(df.repartition(by), path, [by])
    columns = df.columns
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a folder that doesn't exist yet and return it read back,
    so that everything derived from it agrees and is worked out once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
