"""Outages and availability from incidents that may overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.text import status_is
from cadence.functions.timeutil import INTERVAL_MICROS, epoch_bucket, utc_date
from cadence.operators.asof import latest_values

DAY = INTERVAL_MICROS["day"]


def earlier_maximum(rows: DataFrame, keys: list[str], time: str, tie: str, value: str, name: str, bucket_micros: int = DAY) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the rows before each, by ``time`` and then ``tie``.

    Rows are sorted within time buckets; the greatest value of all earlier
    buckets comes from a table with one row per bucket.
    """
    bucketed = rows.withColumn("_bucket", epoch_bucket(time, bucket_micros))
    before = Window.partitionBy(*keys, "_bucket").orderBy(time, tie).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = bucketed.groupBy(*keys, "_bucket").agg(F.max(value).alias("_most")).withColumn("_carried", F.max("_most").over(earlier)).drop("_most")
    found = bucketed.withColumn("_here", F.max(value).over(before)).join(buckets, [*keys, "_bucket"])
    return found.select(*rows.columns, F.greatest("_here", "_carried").alias(name))


def outages(incidents: DataFrame) -> DataFrame:
    """repository, started_at and ended_at of each outage: closed incidents that overlap or touch are one."""
    down = incidents.where(status_is("state", "closed") & (F.col("closed_at") > F.col("created_at"))).select(
        "repository", "issue_number", "created_at", "closed_at"
    )
    marked = earlier_maximum(down, ["repository"], "created_at", "issue_number", "closed_at", "_down_until")
    starts = marked.where(F.col("_down_until").isNull() | (F.col("created_at") > F.col("_down_until")))
    joined = latest_values(
        down, starts, ["repository"], "created_at", "created_at", "issue_number", {"started_at": F.col("created_at")}, bucket_micros=DAY
    )
    return joined.groupBy("repository", "started_at").agg(F.max("closed_at").alias("ended_at"))


def service_availability(incidents: DataFrame) -> DataFrame:
    """Outages, downtime and availability per repository and month.

    Every repository with a closed incident has a row for each month of the
    whole table's time, also for months without downtime. An outage counts in
    the month it begins in; its downtime is split at the ends of months. Open
    incidents have no known end and are left out.
    """
    found = outages(incidents)

    def month(time: str) -> Column:
        return F.trunc(utc_date(time), "month")

    def hours(micros: Column) -> Column:
        return micros / F.lit(float(INTERVAL_MICROS["hour"]))

    def day_micros(day: Column) -> Column:
        return F.unix_date(day).cast("long") * DAY

    span = found.agg(F.min(month("started_at")).alias("first"), F.max(month("ended_at")).alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)")).alias("month"))
    rows = found.select("repository").distinct().join(F.broadcast(months))

    begun = found.groupBy("repository", month("started_at").alias("month")).agg(
        F.count(F.lit(1)).alias("outages"), F.max(hours(F.unix_micros("ended_at") - F.unix_micros("started_at"))).alias("longest_outage_hours")
    )
    next_month = day_micros(F.add_months("month", 1))
    parts = found.withColumn("first", month("started_at")).withColumn("last", month("ended_at")).withColumn(
        "month", F.explode(F.expr("sequence(first, last, INTERVAL 1 MONTH)"))
    )
    within = F.least(F.unix_micros("ended_at"), next_month) - F.greatest(F.unix_micros("started_at"), day_micros(F.col("month")))
    down = parts.groupBy("repository", "month").agg(hours(F.sum(within)).alias("downtime_hours"))
    downtime = F.coalesce("downtime_hours", F.lit(0.0))
    return rows.join(begun, ["repository", "month"], "left").join(down, ["repository", "month"], "left").select(
        "repository", "month", F.coalesce("outages", F.lit(0)).alias("outages"), downtime.alias("downtime_hours"), "longest_outage_hours",
        (100 * (1 - downtime / hours(next_month - day_micros(F.col("month"))))).alias("availability_percent"),
    )
