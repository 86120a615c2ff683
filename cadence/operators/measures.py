"""The four delivery metrics and their tiers, per group.

``by`` is a list of grouping columns (default: repository). Medians are exact
and interpolated (``percentile(x, 0.5)``); they are fed whole minutes, which
bounds the number of distinct values each group's partial aggregate keeps.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import tiers
from cadence.functions.text import status_is
from cadence.functions.timeutil import INTERVAL_MICROS, minutes_between, utc_date
from cadence.operators.correlate import flag_deployments, lead_time_pairs
from cadence.operators.summaries import restore_minutes
from cadence.operators.sweep import aggregate_following

BY_REPOSITORY = ("repository",)


def _median_hours(minutes: str) -> Column:
    return F.percentile(F.col(minutes), F.lit(0.5)) / F.lit(60.0)


def daily_deployment_rate(deployments: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    """Deployments per active day (distinct UTC dates with a deployment)."""
    return (
        deployments.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("deployments"), F.countDistinct(utc_date("created_at")).alias("active_days"))
        .withColumn("daily_rate", F.try_divide(F.col("deployments").cast("double"), F.col("active_days").cast("double")))
    )


def lead_time_minutes(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Matched PR-deployment pairs with ``lead_time_minutes``; PR columns keep their names."""
    return lead_time_pairs(pull_requests, deployments, how="inner")


def median_lead_time_hours(
    pull_requests: DataFrame, deployments: DataFrame, by=BY_REPOSITORY, pairs: DataFrame | None = None
) -> DataFrame:
    """Interpolated median lead time in hours over PR-deployment pairs, by the PR's columns.

    ``pairs`` may be passed in precomputed (:func:`lead_time_minutes`).
    """
    pairs = pairs if pairs is not None else lead_time_minutes(pull_requests, deployments)
    return pairs.groupBy(*by).agg(
        F.count(F.lit(1)).alias("pairs"), _median_hours("lead_time_minutes").alias("median_lead_time_hours")
    )


def lead_time_tier(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Lead-time tier per repository of ``pull_requests``; no pair gives ``No Data``."""
    repos = pull_requests.select("repository").distinct()
    med = median_lead_time_hours(pull_requests, deployments)
    return repos.join(med, "repository", "left").select(
        "repository",
        "median_lead_time_hours",
        tiers.lead_time_tier("median_lead_time_hours").alias("tier"),
        tiers.lead_time_label("median_lead_time_hours").alias("label"),
    )


def flagged(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    """Deployments (``by`` columns, id, time) with ``has_incident``."""
    cols = list(dict.fromkeys([*by, "deployment_id", "repository", "created_at"]))
    return flag_deployments(deployments.select(*cols), incidents.select("repository", "created_at"))


def cfr_counts(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY, flags: DataFrame | None = None) -> DataFrame:
    """Per group: deployments and those followed by an incident within 24 h.

    The stored deployments table is unique on ``deployment_id``, so row counts
    are distinct-deployment counts without a second shuffle on the id.
    ``flags`` may be passed in precomputed (:func:`flagged`, with ``by``).
    """
    f = flags if flags is not None else flagged(deployments, incidents, by)
    return f.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_deployments"),
        F.sum("has_incident").cast("long").alias("deployments_with_incidents"),
    )


def deployments_with_incidents(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    return cfr_counts(deployments, incidents, by).select(*by, "deployments_with_incidents")


def total_deployments(deployments: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    """Deployments per group (the stored table is unique on ``deployment_id``)."""
    return deployments.groupBy(*by).agg(F.count(F.lit(1)).alias("total_deployments"))


def _cfr(num: str, den: str) -> Column:
    return F.coalesce(F.try_divide(F.col(num).cast("double") * F.lit(100.0), F.col(den).cast("double")), F.lit(0.0))


def cfr_percent(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY, flags: DataFrame | None = None) -> DataFrame:
    """Change failure rate over all deployments: 100 x flagged / total, unrounded."""
    return cfr_counts(deployments, incidents, by, flags).withColumn(
        "cfr_percent", _cfr("deployments_with_incidents", "total_deployments")
    )


def cfr_tier(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    pct = cfr_percent(deployments, incidents, by)
    return pct.select(
        *by, "cfr_percent", tiers.cfr_tier("cfr_percent").alias("tier"), tiers.cfr_label("cfr_percent").alias("label")
    )


def _mttr(incidents: DataFrame, by) -> DataFrame:
    return restore_minutes(incidents).groupBy(*by).agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        _median_hours("restore_minutes").alias("median_mttr_hours"),
        (F.avg("restore_minutes") / F.lit(60.0)).alias("mean_mttr_hours"),
    )


def median_mttr_hours(incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    return _mttr(incidents, by).select(*by, "closed_incidents", "median_mttr_hours")


def mean_mttr_hours(incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    return _mttr(incidents, by).select(*by, "closed_incidents", "mean_mttr_hours")


def mttr_tier(incidents: DataFrame) -> DataFrame:
    """Restore-time tier per repository of ``incidents``; empty population gives ``No Data``."""
    repos = incidents.select("repository").distinct()
    med = median_mttr_hours(incidents)
    return repos.join(med, "repository", "left").select(
        "repository",
        "median_mttr_hours",
        tiers.mttr_tier("median_mttr_hours").alias("tier"),
        tiers.mttr_label("median_mttr_hours").alias("label"),
    )


def deployment_frequency_tier(deployments: DataFrame, start: str, end: str, by=BY_REPOSITORY) -> DataFrame:
    """Frequency tier from deployments per calendar day over ``start``..``end`` (inclusive dates)."""
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    days = (last - first).days + 1
    start_at, end_at = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last + dt.timedelta(days=1)))
    in_period = deployments.where((F.col("created_at") >= F.lit(start_at)) & (F.col("created_at") < F.lit(end_at)))
    counts = in_period.groupBy(*by).agg(F.count(F.lit(1)).alias("deployments"))
    per_day = F.col("deployments").cast("double") / F.lit(float(days))
    return counts.select(
        *by,
        "deployments",
        per_day.alias("per_day"),
        tiers.frequency_tier(per_day).alias("tier"),
        tiers.frequency_label(per_day).alias("label"),
    )


def deployment_based_mttr(deployments: DataFrame, incidents: DataFrame, by=BY_REPOSITORY) -> DataFrame:
    """Median hours from a deployment to the last close among its in-window incidents.

    A deployment counts only when it has at least one in-window incident and
    all of them are closed with a close time.
    """
    closed = status_is("state", "closed") & F.col("closed_at").isNotNull()
    d = deployments.select(*dict.fromkeys([*by, "repository", "created_at"]))
    per_deploy = aggregate_following(
        d, incidents, ["repository"], "created_at", "created_at", 24 * INTERVAL_MICROS["hour"], INTERVAL_MICROS["hour"],
        sums={"_open": F.when(closed, 0).otherwise(1)}, maxima={"_last_close": F.col("closed_at")},
    ).where(F.col("_open") == 0).withColumn("_minutes", minutes_between("created_at", "_last_close"))
    return per_deploy.groupBy(*by).agg(
        F.count(F.lit(1)).alias("deployments_counted"), _median_hours("_minutes").alias("median_restore_hours")
    )
