"""Typed load and save of the stored tables.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files,
optionally partitioned). Reads apply the explicit schema, so column pruning and
predicate pushdown reach the Parquet scan. Writes go to a fresh folder and are
published by the caller; a path being read is never overwritten in place.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions.timeutil import instant, utc_date
from cadence.sources.schemas import TABLE_SCHEMAS

STORED_TABLES = ("deployments", "pull_requests", "incidents", "repositories", "deployment_metrics_daily")

#: How each stored table is partitioned on write: by the UTC date of a column.
PARTITION_DATE = {
    "deployments": "created_at",
    "pull_requests": "created_at",
    "incidents": "created_at",
    "deployment_metrics_daily": "date",
    "repositories": None,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, since: str | dt.datetime | None = None) -> DataFrame:
    """Load one table with its declared schema (extra partition columns are dropped).

    With ``since``, only rows created from that instant on. A table kept in
    folders by date, as :func:`write_table` leaves it, then has only the folders
    from that date on opened.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    if since is not None:
        since, time = instant(since), PARTITION_DATE[name]
        if time is None:
            raise ValueError(f"{name} has no date to read from")
        df = df.where(F.col(time) >= F.lit(since.date() if time == "date" else since))
        if "created_date" in df.columns:
            df = df.where(F.col("created_date") >= F.lit(since.date()))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def _partition_column(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    date_col = PARTITION_DATE.get(name)
    if date_col == "date":
        return df, ["date"]
    if date_col is not None:
        return df.withColumn("created_date", utc_date(date_col)), ["created_date"]
    return df, []


def write_table(df: DataFrame, path: str, name: str, mode: str = "errorifexists") -> None:
    """Write a stored table as Parquet, partitioned by its date column.

    Fact tables are partitioned by ``created_date`` (the UTC date of the
    immutable ``created_at``) so date-sliced queries and merges prune whole
    folders. Rows are brought together by date and rebalanced: adaptive
    execution splits a large date over several writers and joins small ones,
    by size, so neither file counts nor one busy date grow out of hand.
    """
    out, partition_by = _partition_column(df, name)
    if partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
        writer = out.write.mode(mode).partitionBy(*partition_by)
    else:
        writer = out.write.mode(mode)
    writer.parquet(path)


def write_to_database(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, mode: str = "errorifexists") -> None:
    """Hand a table to a reporting database through Spark's JDBC writer.

    ``properties`` carries the driver class and credentials; the write is
    parallel (one connection per partition), so size ``numPartitions`` /
    ``batchsize`` in ``properties`` for the database.
    """
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
