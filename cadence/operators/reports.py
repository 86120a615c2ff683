"""Report datasets behind the dashboard pages.

Each dataset aggregates the facts first (one row per group) and only then
joins the small aggregates together, so no join ever runs at fact scale here
except the correlation joins in :mod:`cadence.operators.correlate`.
Weeks start on Monday (UTC). Frequency, lead time and CFR are dated by
deployment time; restore time by incident creation.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions import tiers
from cadence.functions.text import fold, fold_ws, is_production, status_in, status_is
from cadence.functions.timeutil import INTERVAL_MICROS, minutes_between, utc_date, week_start
from cadence.operators import measures
from cadence.operators.asof import OWN, latest_values
from cadence.operators.correlate import count_preceding_deployments, lead_time_pairs
from cadence.operators.summaries import FAILED_STATUSES, SUCCESS_STATUSES, restore_minutes
from cadence.operators.sweep import count_between


def _with_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df``.

    Each column becomes a scalar subquery: Spark evaluates the aggregate once
    and inlines the value, with no join.
    """
    for name in scalar.columns:
        df = df.withColumn(name, scalar.select(name).scalar())
    return df


def _calendar(bounds: DataFrame, lo: str, hi: str, step_days: int, name: str) -> DataFrame:
    """Dates from ``lo`` to ``hi`` of a one-row ``bounds`` frame, every ``step_days``."""
    return bounds.where(F.col(lo).isNotNull()).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr(f"INTERVAL {step_days} DAYS"))).alias(name)
    )


def _median_hours(col: str) -> Column:
    return F.percentile(F.col(col), F.lit(0.5)) / F.lit(60.0)


# --------------------------------------------------------------------------
# Main page
# --------------------------------------------------------------------------


def scorecard(
    deployments: DataFrame,
    pull_requests: DataFrame,
    incidents: DataFrame,
    period: tuple[str, str],
    flags: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The four metrics and their tiers, one row per repository seen in any fact.

    ``flags`` (deployments with ``has_incident``) and ``pairs`` (lead-time
    pairs) may be passed in when several datasets share them.
    """
    repos = (
        deployments.select("repository")
        .union(pull_requests.select("repository"))
        .union(incidents.select("repository"))
        .distinct()
    )
    rate = measures.daily_deployment_rate(deployments).select("repository", "daily_rate")
    freq = measures.deployment_frequency_tier(deployments, *period).select("repository", F.col("tier").alias("frequency_tier"))
    lead = measures.median_lead_time_hours(pull_requests, deployments, pairs=pairs).select("repository", "median_lead_time_hours")
    cfr = measures.cfr_percent(deployments, incidents, flags=flags).select("repository", "cfr_percent")
    mttr = measures.median_mttr_hours(incidents).select("repository", "median_mttr_hours")
    joined = reduce(lambda a, b: a.join(b, "repository", "left"), [repos, rate, freq, lead, cfr, mttr])
    return joined.select(
        "repository",
        "daily_rate",
        F.coalesce("frequency_tier", F.lit(tiers.NO_DATA)).alias("frequency_tier"),
        "median_lead_time_hours",
        tiers.lead_time_tier("median_lead_time_hours").alias("lead_time_tier"),
        "cfr_percent",
        tiers.cfr_tier("cfr_percent").alias("cfr_tier"),
        "median_mttr_hours",
        tiers.mttr_tier("median_mttr_hours").alias("mttr_tier"),
    )


def weekly_scorecard(
    deployments: DataFrame,
    pull_requests: DataFrame,
    incidents: DataFrame,
    flags: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The four metrics per calendar week, every week from the first to the last with activity."""
    if flags is None:
        d = deployments.select("deployment_id", "repository", "created_at")
        flags = measures.flagged(d, incidents)
    flagged = flags.withColumn("week", week_start("created_at"))
    dep = flagged.groupBy("week").agg(
        F.count(F.lit(1)).alias("deployments"),
        F.countDistinct(utc_date("created_at")).alias("_days"),
        F.sum("has_incident").alias("_hit"),
    )
    lead = (
        (pairs if pairs is not None else lead_time_pairs(pull_requests, deployments))
        .groupBy(week_start("deployed_at").alias("week"))
        .agg(_median_hours("lead_time_minutes").alias("median_lead_time_hours"))
    )
    mttr = (
        restore_minutes(incidents)
        .groupBy(week_start("created_at").alias("week"))
        .agg(_median_hours("restore_minutes").alias("median_mttr_hours"))
    )
    activity = deployments.select(week_start("created_at").alias("w")).union(incidents.select(week_start("created_at").alias("w")))
    weeks = _calendar(activity.agg(F.min("w").alias("lo"), F.max("w").alias("hi")), "lo", "hi", 7, "week")
    joined = weeks.join(dep, "week", "left").join(lead, "week", "left").join(mttr, "week", "left")
    return joined.select(
        "week",
        F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"),
        F.try_divide(F.col("deployments").cast("double"), F.col("_days").cast("double")).alias("daily_rate"),
        "median_lead_time_hours",
        F.try_divide(F.col("_hit").cast("double") * 100.0, F.col("deployments").cast("double")).alias("cfr_percent"),
        "median_mttr_hours",
    )


# --------------------------------------------------------------------------
# Deployment frequency page
# --------------------------------------------------------------------------


def _period(ts: str, grain: str) -> Column:
    if grain == "day":
        return utc_date(ts)
    if grain == "week":
        return week_start(ts)
    raise ValueError("grain must be 'day' or 'week'")


def deployment_trend(deployments: DataFrame, grain: str = "day") -> DataFrame:
    """Deployments per UTC day (or Monday week), every period from the first to the last, empty ones 0.

    The period column is ``date`` for days and ``week`` for weeks.
    """
    name = "date" if grain == "day" else "week"
    counts = deployments.groupBy(_period("created_at", grain).alias(name)).agg(F.count(F.lit(1)).alias("deployments"))
    step = 1 if grain == "day" else 7
    periods = _calendar(counts.agg(F.min(name).alias("lo"), F.max(name).alias("hi")), "lo", "hi", step, name)
    return periods.join(counts, name, "left").select(name, F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"))


def deployment_breakdown(deployments: DataFrame) -> DataFrame:
    """Count and share of deployments by repository and by folded environment."""
    grouped = (
        deployments.groupingSets([["repository"], ["_env"]], "repository", fold("environment").alias("_env"))
        .agg(F.count(F.lit(1)).alias("deployments"), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit("repository")).otherwise(F.lit("environment")).alias("dimension"),
            F.when(F.col("_g") == 1, F.col("repository")).otherwise(F.col("_env")).alias("value"),
            "deployments",
        )
    )
    total = deployments.agg(F.count(F.lit(1)).alias("_total"))
    return _with_scalar(grouped, total).select(
        "dimension", "value", "deployments", (F.col("deployments") / F.col("_total")).alias("share")
    )


def deployment_success_rate(deployments: DataFrame, by=("repository",)) -> DataFrame:
    """Success and failure shares per group, with the status sets of the daily rollup."""
    agg = deployments.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(status_in("status", SUCCESS_STATUSES), 1)).alias("successful"),
        F.count(F.when(status_in("status", FAILED_STATUSES), 1)).alias("failed"),
    )
    return agg.select(
        *by, "total", "successful", "failed",
        (F.col("successful") / F.col("total")).alias("success_rate"),
        (F.col("failed") / F.col("total")).alias("failure_rate"),
    )


# --------------------------------------------------------------------------
# Lead time page
# --------------------------------------------------------------------------


def lead_time_trend(pull_requests: DataFrame, deployments: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Weekly median lead time, pairs dated by deployment."""
    pairs = pairs if pairs is not None else lead_time_pairs(pull_requests, deployments)
    return pairs.groupBy(week_start("deployed_at").alias("week")).agg(
        F.count(F.lit(1)).alias("pairs"), _median_hours("lead_time_minutes").alias("median_lead_time_hours")
    )


def lead_time_histogram(
    pull_requests: DataFrame,
    deployments: DataFrame,
    lo: float = 0,
    hi: float = 168,
    bins: int = 7,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Lead-time pairs per fixed-width hour bucket; bucket 0 underflow, ``bins + 1`` overflow."""
    width = (hi - lo) / bins
    hours = F.col("lead_time_minutes").cast("double") / 60.0
    # Compare in minutes so integral bucket edges are exact.
    minutes = F.col("lead_time_minutes").cast("double")
    bucket = (
        F.when(minutes < lo * 60, 0)
        .when(minutes >= hi * 60, bins + 1)
        .otherwise(F.floor((minutes - lo * 60) / (width * 60)).cast("int") + 1)
    )
    pairs = (pairs if pairs is not None else lead_time_pairs(pull_requests, deployments)).where(hours.isNotNull())
    counts = pairs.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("pairs"))
    spark = pull_requests.sparkSession
    edges = spark.range(0, bins + 2).select(
        F.col("id").cast("int").alias("bucket"),
        F.when(F.col("id") == 0, F.lit(None)).otherwise(F.lit(lo) + (F.col("id") - 1) * F.lit(width)).cast("double").alias("lower_hours"),
        F.when(F.col("id") == bins + 1, F.lit(None)).otherwise(F.lit(lo) + F.col("id") * F.lit(width)).cast("double").alias("upper_hours"),
    )
    return edges.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "lower_hours", "upper_hours", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs")
    )


def lead_time_by_repository(pull_requests: DataFrame, deployments: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per PR repository: PRs, deployed PRs, median lead time and tier; fastest first."""
    prs = pull_requests.groupBy("repository").agg(F.countDistinct("pr_number").alias("prs"))
    pairs = pairs if pairs is not None else lead_time_pairs(pull_requests, deployments)
    med = pairs.groupBy("repository").agg(
        F.countDistinct("pr_number").alias("deployed_prs"), _median_hours("lead_time_minutes").alias("median_lead_time_hours")
    )
    return (
        prs.join(med, "repository", "left")
        .select(
            "repository",
            "prs",
            F.coalesce("deployed_prs", F.lit(0)).cast("long").alias("deployed_prs"),
            "median_lead_time_hours",
            tiers.lead_time_tier("median_lead_time_hours").alias("tier"),
        )
        .orderBy(F.col("median_lead_time_hours").asc_nulls_last(), "repository")
    )


# --------------------------------------------------------------------------
# Change failure page
# --------------------------------------------------------------------------


def cfr_trend(deployments: DataFrame, incidents: DataFrame, flags: DataFrame | None = None, grain: str = "week") -> DataFrame:
    """CFR per week (or day) from summed counts (never an average of daily rates)."""
    name = "date" if grain == "day" else "week"
    if flags is None:
        flags = measures.flagged(deployments.select("deployment_id", "repository", "created_at"), incidents)
    counts = measures.cfr_counts(None, None, by=[name], flags=flags.withColumn(name, _period("created_at", grain)))
    return counts.select(
        name,
        F.col("total_deployments").alias("deployments"),
        "deployments_with_incidents",
        (F.col("deployments_with_incidents").cast("double") * 100.0 / F.col("total_deployments")).alias("cfr_percent"),
    )


def cfr_by_repository(deployments: DataFrame, incidents: DataFrame, flags: DataFrame | None = None) -> DataFrame:
    """CFR with counts and tier per repository, worst first."""
    pct = measures.cfr_percent(deployments, incidents, flags=flags)
    return pct.select(
        "repository",
        F.col("total_deployments").alias("deployments"),
        "deployments_with_incidents",
        "cfr_percent",
        tiers.cfr_tier("cfr_percent").alias("tier"),
    ).orderBy(F.col("cfr_percent").desc(), "repository")


def cfr_by_product(deployments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Share of all deployments hit by each product's incidents.

    A product slicer filters incidents only, so the denominator is every
    deployment of every repository. A deployment is hit if one of the product's
    incidents opened up to 24 hours after it, and counts with the first of
    them: for each incident, the deployments since the product's incident
    before it are counted, at most 24 hours back. No deployment is copied per
    product or paired with incidents. NULL product is its own group.
    """
    hour = INTERVAL_MICROS["hour"]
    inc = incidents.select(
        "repository", "issue_number", "created_at", fold_ws("product").alias("product")
    ).withColumns({"_pnull": F.col("product").isNull(), "_pval": F.coalesce(F.col("product"), F.lit(""))})
    per_product = inc.groupBy("_pnull", "_pval").agg(F.first("product").alias("product"), F.count(F.lit(1)).alias("incidents"))
    keys = ["repository", "_pnull", "_pval"]
    inc = latest_values(inc, inc, keys, "created_at", "created_at", "issue_number", {"_before": F.col("created_at")}, place=OWN)
    opened = F.unix_micros("created_at")
    since = F.greatest(opened - 24 * hour, F.unix_micros("_before") + 1)
    ids = ["issue_number", "_pnull", "_pval"]
    counted = count_between(inc, deployments, ["repository"], ids, since, opened, "created_at", hour, name="_hit")
    hits = counted.groupBy("_pnull", "_pval").agg(F.sum("_hit").cast("long").alias("deployments_hit"))
    total = deployments.agg(F.count(F.lit(1)).alias("_total"))
    joined = per_product.join(hits, ["_pnull", "_pval"], "left").select(
        "product", "incidents", F.coalesce("deployments_hit", F.lit(0)).cast("long").alias("deployments_hit")
    )
    return _with_scalar(joined, total).select(
        "product", "incidents", "deployments_hit",
        F.try_divide(F.col("deployments_hit").cast("double") * 100.0, F.col("_total").cast("double")).alias("cfr_percent"),
    )


# --------------------------------------------------------------------------
# Restore page
# --------------------------------------------------------------------------


def incident_details(incidents: DataFrame, deployments: DataFrame) -> DataFrame:
    """One row per incident with restore minutes and the deployments in the 24 h before it."""
    d = deployments.select("repository", "created_at")
    counted = count_preceding_deployments(incidents, d)
    closed = status_is("state", "closed") & F.col("closed_at").isNotNull()
    return counted.select(
        "repository", "issue_number", "title", "product", "state", "created_at", "closed_at",
        F.when(closed, minutes_between("created_at", "closed_at")).cast("long").alias("restore_minutes"),
        F.coalesce("deployments_in_window", F.lit(0)).cast("long").alias("deployments_in_window"),
    )


def mttr_trend(incidents: DataFrame, grain: str = "week") -> DataFrame:
    """Median and mean restore time per week (or day), incidents dated by creation."""
    name = "date" if grain == "day" else "week"
    return restore_minutes(incidents).groupBy(_period("created_at", grain).alias(name)).agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        _median_hours("restore_minutes").alias("median_mttr_hours"),
        (F.avg("restore_minutes") / 60.0).alias("mean_mttr_hours"),
    )


def mttr_by_repository(incidents: DataFrame) -> DataFrame:
    """Per repository: incidents, closed, median and mean restore hours and tier; slowest first."""
    all_inc = incidents.groupBy("repository").agg(F.count(F.lit(1)).alias("incidents"))
    closed = restore_minutes(incidents).groupBy("repository").agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        _median_hours("restore_minutes").alias("median_mttr_hours"),
        (F.avg("restore_minutes") / 60.0).alias("mean_mttr_hours"),
    )
    return (
        all_inc.join(closed, "repository", "left")
        .select(
            "repository",
            "incidents",
            F.coalesce("closed_incidents", F.lit(0)).cast("long").alias("closed_incidents"),
            "median_mttr_hours",
            "mean_mttr_hours",
            tiers.mttr_tier("median_mttr_hours").alias("tier"),
        )
        .orderBy(F.col("median_mttr_hours").desc_nulls_last(), "repository")
    )


def incident_timeline(incidents: DataFrame) -> DataFrame:
    """Opened, closed and still-open incidents per UTC day, no gaps.

    Open and close events are first reduced to one row per date; the running
    totals then run over that per-date table, whose size is the number of
    days, not the number of incidents.
    """
    events = incidents.select(utc_date("created_at").alias("date"), F.lit(1).alias("o"), F.lit(0).alias("c")).union(
        incidents.where(F.col("closed_at").isNotNull()).select(
            utc_date("closed_at").alias("date"), F.lit(0).alias("o"), F.lit(1).alias("c")
        )
    )
    daily = events.groupBy("date").agg(F.sum("o").alias("opened"), F.sum("c").alias("closed"))
    bounds = incidents.agg(
        F.min(utc_date("created_at")).alias("lo"),
        F.greatest(F.max(utc_date("created_at")), F.max(utc_date("closed_at"))).alias("hi"),
    )
    days = _calendar(bounds, "lo", "hi", 1, "date")
    # Every date with an event or on the calendar, so closes before the first
    # creation date still count in the running total.
    all_days = days.union(daily.select("date")).distinct()
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (
        all_days.join(daily, "date", "left")
        .select("date", F.coalesce("opened", F.lit(0)).alias("opened"), F.coalesce("closed", F.lit(0)).alias("closed"))
        .withColumn("open_at_end", F.sum("opened").over(running) - F.sum("closed").over(running))
    )
    return filled.join(days, "date", "left_semi").select(
        "date", F.col("opened").cast("long"), F.col("closed").cast("long"), F.col("open_at_end").cast("long")
    )


# --------------------------------------------------------------------------
# Ownership
# --------------------------------------------------------------------------


def repository_owners(repositories: DataFrame) -> DataFrame:
    """(repository, team) pairs from the registry; a team text listing several
    teams (joined with ``', '``) gives one row per team, without blank ones, and
    a repository without a team gives a NULL team."""
    names = F.filter(F.split(F.col("team"), ", "), lambda name: F.trim(name) != "")
    return repositories.select(F.col("name").alias("repository"), F.explode_outer(names).alias("team")).distinct()


def _metric_rows(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """What the four metrics aggregate, one row per deployment, lead-time pair and incident.

    ``repository`` and ``week`` say where a row counts. Deployments fill ``day``
    and ``has_incident``, pairs ``lead_minutes`` and closed incidents
    ``restore_minutes``; the rest is NULL, so one grouping serves all metrics.
    """
    closed = status_is("state", "closed") & F.col("closed_at").isNotNull()
    flags = measures.flagged(deployments, incidents).select(
        "repository", week_start("created_at").alias("week"), utc_date("created_at").alias("day"), "has_incident"
    )
    pairs = lead_time_pairs(pull_requests, deployments).select(
        "repository", week_start("deployed_at").alias("week"), F.col("lead_time_minutes").alias("lead_minutes")
    )
    restores = incidents.select(
        "repository", week_start("created_at").alias("week"), F.when(closed, minutes_between("created_at", "closed_at")).alias("restore_minutes")
    )
    rows = flags.unionByName(pairs, allowMissingColumns=True).unionByName(restores, allowMissingColumns=True)
    return rows.where(F.col("week").isNotNull())


def _four_metrics() -> list[Column]:
    """Aggregates over :func:`_metric_rows`."""
    deployments = F.count("has_incident")
    return [
        deployments.alias("deployments"),
        F.try_divide(deployments.cast("double"), F.countDistinct("day").cast("double")).alias("daily_rate"),
        _median_hours("lead_minutes").alias("median_lead_time_hours"),
        F.try_divide(F.sum("has_incident").cast("double") * 100.0, deployments.cast("double")).alias("cfr_percent"),
        _median_hours("restore_minutes").alias("median_mttr_hours"),
    ]


def weekly_team_scorecard(
    deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, repositories: DataFrame
) -> DataFrame:
    """The four metrics per owning team and calendar week.

    A record counts for each team that owns its repository (a pair: the PR's
    repository), or for the NULL team. Every team has all weeks from its first
    to its last activity.
    """
    rows = _metric_rows(deployments, pull_requests, incidents).join(repository_owners(repositories), "repository", "left")
    per_week = rows.groupBy("team", "week").agg(*_four_metrics())
    weeks = per_week.groupBy(F.col("team").alias("_team")).agg(
        F.explode(F.sequence(F.min("week"), F.max("week"), F.expr("INTERVAL 7 DAYS"))).alias("_week")
    )
    same = F.col("_team").eqNullSafe(F.col("team")) & (F.col("_week") == F.col("week"))
    return weeks.join(per_week, same, "left").select(
        F.col("_team").alias("team"), F.col("_week").alias("week"), F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"),
        "daily_rate", "median_lead_time_hours", "cfr_percent", "median_mttr_hours",
    )


def executive_dashboard(sliced: dict[str, DataFrame], dates: tuple[str, str]) -> DataFrame:
    """The four metrics and tiers of a sliced selection, in total and for each week that touches ``dates``.

    ``sliced`` holds the facts that the shared slicers left. The frequency tier
    judges deployments per selected calendar day; a week cut by the selection
    has fewer than seven.
    """
    rows = _metric_rows(sliced["deployments"], sliced["pull_requests"], sliced["incidents"])
    period = F.when(F.grouping("week") == 1, F.lit("total")).otherwise(F.col("week").cast("string"))
    found = rows.rollup("week").agg(period.alias("_period"), *_four_metrics()).drop("week")

    first, last = (dt.date.fromisoformat(day) for day in dates)
    days = Counter(day - dt.timedelta(days=day.weekday()) for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)))
    spans = {"total": sum(days.values())} | {monday.isoformat(): n for monday, n in days.items()}
    calendar = F.array(*[F.struct(F.lit(name).alias("period"), F.lit(float(n)).alias("days")) for name, n in spans.items()])
    periods = rows.sparkSession.range(1).select(F.inline(calendar))

    per_day = F.when(F.col("deployments") > 0, F.col("deployments").cast("double") / F.col("days"))
    return periods.join(found, F.col("period") == F.col("_period"), "left").select(
        "period",
        F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"),
        "daily_rate",
        tiers.frequency_tier(per_day).alias("frequency_tier"),
        "median_lead_time_hours",
        tiers.lead_time_tier("median_lead_time_hours").alias("lead_time_tier"),
        "cfr_percent",
        tiers.cfr_tier("cfr_percent").alias("cfr_tier"),
        "median_mttr_hours",
        tiers.mttr_tier("median_mttr_hours").alias("mttr_tier"),
    )


def delivery_stages(pull_requests: DataFrame, deployments: DataFrame) -> DataFrame:
    """Median hours that merged PRs spend in coding, review and waiting for production, per repository.

    A PR is released by the earliest successful production deployment of its
    merge commit, in any repository. Each median covers the PRs that have both
    of its times.
    """
    released = (
        deployments.where(is_production("environment") & status_is("status", "SUCCESS") & F.col("commit_sha").isNotNull())
        .groupBy("commit_sha").agg(F.min("created_at").alias("released_at"))
    )
    p = pull_requests.select("repository", "merge_commit_sha", "first_commit_date", "created_at", "merged_at")
    started = F.coalesce("first_commit_date", "created_at")
    timed = p.join(released, F.col("merge_commit_sha") == F.col("commit_sha"), "left").select(
        "repository", "released_at",
        minutes_between("first_commit_date", "created_at").alias("coding"),
        minutes_between("created_at", "merged_at").alias("review"),
        minutes_between("merged_at", "released_at").alias("release"),
        minutes_between(started, "released_at").alias("total"),
    )
    return timed.groupBy("repository").agg(
        F.count(F.lit(1)).alias("prs"), F.count("released_at").alias("released_prs"),
        *[_median_hours(stage).alias(f"{stage}_hours") for stage in ("coding", "review", "release", "total")],
    )


def team_scorecard(
    deployments: DataFrame,
    pull_requests: DataFrame,
    incidents: DataFrame,
    repositories: DataFrame,
    flags: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """The four metrics and their tiers per owning team.

    Records are attributed to every team owning their repository (the PR's
    repository for lead time); records of repositories without a registered
    team fall in the NULL team. The ownership table has one row per
    (repository, team), so each fact row fans out only to its repository's
    few teams, and every metric is aggregated per team before the joins.
    """
    owners = repository_owners(repositories)
    if flags is None:
        flags = measures.flagged(deployments.select("deployment_id", "repository", "created_at"), incidents)
    if pairs is None:
        pairs = lead_time_pairs(pull_requests, deployments)

    def owned(df: DataFrame) -> DataFrame:
        return df.join(owners, "repository", "left")

    dep = owned(flags).groupBy("team").agg(
        F.countDistinct("deployment_id").alias("deployments"),
        F.countDistinct(utc_date("created_at")).alias("_days"),
        F.countDistinct(F.when(F.col("has_incident") == 1, F.col("deployment_id"))).alias("_hit"),
    )
    lead = owned(pairs).groupBy("team").agg(_median_hours("lead_time_minutes").alias("median_lead_time_hours"))
    mttr = owned(restore_minutes(incidents)).groupBy("team").agg(_median_hours("restore_minutes").alias("median_mttr_hours"))
    teams = (
        dep.select("team")
        .union(lead.select("team"))
        .union(mttr.select("team"))
        .distinct()
    )
    joined = teams
    for n, part in enumerate((dep, lead, mttr)):
        key = f"_team{n}"
        part = part.withColumnRenamed("team", key)
        joined = joined.join(part, joined["team"].eqNullSafe(part[key]), "left").drop(key)
    cfr = F.try_divide(F.col("_hit").cast("double") * 100.0, F.col("deployments").cast("double"))
    daily_rate = F.try_divide(F.col("deployments").cast("double"), F.col("_days").cast("double"))
    return joined.select(
        "team",
        F.coalesce("deployments", F.lit(0)).cast("long").alias("deployments"),
        daily_rate.alias("daily_rate"),
        tiers.frequency_tier(daily_rate).alias("frequency_tier"),
        "median_lead_time_hours",
        tiers.lead_time_tier("median_lead_time_hours").alias("lead_time_tier"),
        cfr.alias("cfr_percent"),
        tiers.cfr_tier(cfr).alias("cfr_tier"),
        "median_mttr_hours",
        tiers.mttr_tier("median_mttr_hours").alias("mttr_tier"),
    )
