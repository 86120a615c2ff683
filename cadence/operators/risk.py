"""How likely each new production release is to cause an incident, learned from earlier releases.

A logistic regression weighs what is known when a release goes out: how often
the repository's earlier releases failed, how many incidents it had in the last
day and week, and the weekday. All of it comes from records created before the
release, so a score never changes afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.timeutil import INTERVAL_MICROS, instant, utc_date
from cadence.operators.asof import production_releases
from cadence.operators.correlate import flag_deployments
from cadence.operators.sweep import count_between

#: A repository's own failed share counts in full only beyond about this many earlier releases.
SHARED_RELEASES = 5
#: An outcome is known a day after the release, so by the start of the second day after its own.
OUTCOME_DAYS = 2
RECENT_DAYS = {"incidents_day": 1, "incidents_week": 7}


def _earlier_outcomes(releases: DataFrame) -> DataFrame:
    """Per repository and day of a release: the releases whose outcome was known by then, and how many had failed."""
    day = utc_date("created_at")
    known = releases.select("repository", F.date_add(day, OUTCOME_DAYS).alias("day"), F.lit(1).alias("known"), "failed")
    asked = releases.select("repository", day.alias("day"), F.lit(0).alias("known"), F.lit(0).alias("failed"))
    days = known.unionByName(asked).groupBy("repository", "day").agg(F.sum("known").alias("known"), F.sum("failed").alias("failed"))
    so_far = Window.partitionBy("repository").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(
        "repository", "day", F.sum("known").over(so_far).alias("earlier"), F.sum("failed").over(so_far).alias("earlier_failed")
    )


def release_history(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Each production release with its outcome ``failed`` (1/0) and what was known of its repository before it.

    ``failed`` says whether an incident of the repository was opened within 24
    hours. ``earlier`` and ``earlier_failed`` count earlier releases by
    outcome, ``incidents_day`` and ``incidents_week`` the incidents opened in
    the time before the release.
    """
    releases = flag_deployments(
        production_releases(deployments).select("deployment_id", "repository", "created_at"), incidents, flag="failed"
    )
    known = releases.withColumn("day", utc_date("created_at")).join(_earlier_outcomes(releases), ["repository", "day"])
    at = F.unix_micros("created_at")
    for name, days in RECENT_DAYS.items():
        known = count_between(
            known, incidents, ["repository"], ["deployment_id"], at - days * INTERVAL_MICROS["day"], at - 1, "created_at",
            INTERVAL_MICROS["hour"], name,
        )
    return known


def _features(overall_share: float) -> dict[str, Column]:
    share = (F.col("earlier_failed") + SHARED_RELEASES * overall_share) / (F.col("earlier") + SHARED_RELEASES)
    weekday = F.dayofweek("day")
    return {
        "usual": F.log(share / (1 - share)),
        **{name: F.log1p(F.col(name).cast("double")) for name in RECENT_DAYS},
        **{f"weekday_{number}": (weekday == number).cast("double") for number in range(1, 8)},
    }


def release_risk(deployments: DataFrame, incidents: DataFrame, since: str | dt.datetime) -> DataFrame:
    """The estimated probability, from 0 to 1, that each production release from ``since`` on causes an incident.

    Learns from all releases whose 24 hours had passed before ``since``. Where
    there are none, the risk is NULL; where all of them ended alike, it is that
    outcome. Returns deployment_id, repository, created_at and risk.
    """
    since = instant(since)
    history = release_history(deployments, incidents).checkpoint()
    learned = history.where(F.col("created_at") < F.lit(since - dt.timedelta(days=1)))
    scored = history.where(F.col("created_at") >= F.lit(since))
    releases, failed = learned.agg(F.count(F.lit(1)), F.sum("failed")).first()
    if not releases:
        risk = F.lit(None).cast("double")
    elif failed in (0, releases):
        risk = F.lit(failed / releases)
    else:
        features = _features(failed / releases)
        rows = learned.select(F.col("failed").cast("double").alias("label"), *[value.alias(name) for name, value in features.items()])
        rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)
        model = LogisticRegression(regParam=1 / releases).fit(rows)
        odds = sum((value * float(weight) for value, weight in zip(features.values(), model.coefficients, strict=True)), F.lit(model.intercept))
        risk = 1 / (1 + F.exp(-odds))
    return scored.select("deployment_id", "repository", "created_at", risk.alias("risk"))
