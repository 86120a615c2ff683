"""Collector summaries, verification queries and headline counts.

Every aggregate here is a partial-plus-final Spark aggregate: each map task
collapses its rows to one row per group before the shuffle, so a repository
holding a large share of all rows costs no more than any other group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.labels import is_incident_labelled
from cadence.functions.numeric import percent, round_half_up
from cadence.functions.text import fold, is_production, status_in, status_is
from cadence.functions.timeutil import instant, minutes_between, utc_date
from cadence.operators.correlate import flag_deployments
from cadence.sources.pages import scan_issue_pages, scan_pull_request_pages

#: Status sets: a deployment succeeded, or failed, when its folded status is in these.
SUCCESS_STATUSES = ("SUCCESS",)
FAILED_STATUSES = ("FAILURE", "ERROR")


def _since(as_of, hours: float) -> dt.datetime:
    return instant(as_of) - dt.timedelta(hours=hours)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _outcome_counts(status: str = "status") -> list[Column]:
    return [
        _count_if(status_in(status, SUCCESS_STATUSES)).alias("successful_deployments"),
        _count_if(status_in(status, FAILED_STATUSES)).alias("failed_deployments"),
    ]


# --------------------------------------------------------------------------
# Deployment rollups
# --------------------------------------------------------------------------


def daily_deployment_metrics(deployments: DataFrame) -> DataFrame:
    """Per UTC date, repository and folded environment: total, successful and failed counts."""
    return deployments.groupBy(
        utc_date("created_at").alias("date"), "repository", fold("environment").alias("environment")
    ).agg(F.count(F.lit(1)).alias("total_deployments"), *_outcome_counts())


def deployment_summary(
    deployments: DataFrame, successful: tuple[str, ...] = ("SUCCESS",), failed: tuple[str, ...] = ("FAILURE",)
) -> DataFrame:
    """The deployment collector's summary as (dimension, value, count) rows.

    Successful counts upper-cased ``SUCCESS`` and failed upper-cased
    ``FAILURE`` only (the rollup's failed set also has ``ERROR``; pass
    ``failed=FAILED_STATUSES`` for that); trailing spaces are not removed here.
    """
    upper = F.upper(F.col("status"))
    totals = deployments.agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(upper.isin(list(successful))).alias("s"),
        _count_if(upper.isin(list(failed))).alias("f"),
    )
    total_rows = totals.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit("total").alias("dimension"), F.col("n").alias("count")),
                    F.struct(F.lit("successful").alias("dimension"), F.col("s").alias("count")),
                    F.struct(F.lit("failed").alias("dimension"), F.col("f").alias("count")),
                ),
                lambda r: (r["dimension"] == "total") | (F.col("n") > 0),
            )
        ).alias("r")
    ).select(F.col("r.dimension").alias("dimension"), F.lit(None).cast("string").alias("value"), F.col("r.count").alias("count"))
    grouped = (
        deployments.groupingSets([["repository"], ["status"]], "repository", "status")
        .agg(F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g"))
        .select(
            F.when(F.col("_g") == 1, F.lit("repository")).otherwise(F.lit("status")).alias("dimension"),
            F.when(F.col("_g") == 1, F.col("repository")).otherwise(F.col("status")).alias("value"),
            "count",
        )
    )
    return total_rows.unionByName(grouped)


def recent_deployment_outcomes(deployments: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per repository and folded environment over the last ``days``: count, successful, failed."""
    recent = deployments.where(F.col("created_at") >= F.lit(_since(as_of, 24 * days)))
    return (
        recent.groupBy("repository", fold("environment").alias("environment"))
        .agg(
            F.count(F.lit(1)).alias("deployment_count"),
            _count_if(status_in("status", SUCCESS_STATUSES)).alias("successful"),
            _count_if(status_in("status", FAILED_STATUSES)).alias("failed"),
        )
        .orderBy(F.col("deployment_count").desc(), "repository", "environment")
    )


def deployment_totals(deployments: DataFrame) -> DataFrame:
    """All-time deployment count per repository and folded environment, largest first."""
    return (
        deployments.groupBy("repository", fold("environment").alias("environment"))
        .agg(F.count(F.lit(1)).alias("total_deployments"))
        .orderBy(F.col("total_deployments").desc(), "repository", "environment")
    )


# --------------------------------------------------------------------------
# Collector summaries over landed pages
# --------------------------------------------------------------------------


def _dimension_rows(keys: DataFrame, key_count: str, with_states: bool = False) -> DataFrame:
    """Summary rows over distinct records ``keys`` (repository, record key[, state])."""
    totals = keys.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("repository").alias("r"))
    head = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("total").alias("dimension"), F.col("n").alias("count")),
                F.struct(F.lit("repositories").alias("dimension"), F.col("r").alias("count")),
            )
        ).alias("x")
    ).select(F.col("x.dimension").alias("dimension"), F.lit(None).cast("string").alias("value"), F.col("x.count").alias("count"))
    per_repo = keys.groupBy(F.col("repository").alias("value")).agg(F.count(F.lit(1)).alias("count"))
    out = head.unionByName(per_repo.select(F.lit("repository").alias("dimension"), "value", "count"))
    if with_states:
        per_state = keys.groupBy(F.col("state").alias("value")).agg(F.count(F.lit(1)).alias("count"))
        out = out.unionByName(per_state.select(F.lit("state").alias("dimension"), "value", "count"))
    return out


def pull_request_summary(pull_request_pages: DataFrame, as_of, base_branch: str = "main", lookback_hours: float = 48) -> DataFrame:
    """The PR collector's summary of merged PRs in its lookback, before SHA-less PRs are dropped."""
    nodes = scan_pull_request_pages(pull_request_pages)
    found = nodes.where(
        (F.col("base_branch") == base_branch)
        & F.col("merged_at").isNotNull()
        & (F.col("merged_at") >= F.lit(_since(as_of, lookback_hours)))
    )
    keys = found.select("repository", "pr_number").distinct()
    return _dimension_rows(keys, "pr_number")


def incident_summary(issue_pages: DataFrame, as_of, lookback_hours: float = 24) -> DataFrame:
    """The incident collector's summary: totals, per repository and per (latest) state."""
    nodes = scan_issue_pages(issue_pages)
    found = nodes.where(
        is_incident_labelled("labels") & (F.col("created_at") >= F.lit(_since(as_of, lookback_hours)))
    )
    latest = found.groupBy("repository", "issue_number").agg(
        F.max_by(F.lower("state"), F.struct("collected_at", "page_id")).alias("state")
    )
    return _dimension_rows(latest, "issue_number", with_states=True)


# --------------------------------------------------------------------------
# Stored-table profiles
# --------------------------------------------------------------------------


def collection_profile(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Rows, distinct repositories and collection time range of each fact table."""

    def profile(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("table"),
            F.count(F.lit(1)).alias("total_rows"),
            F.countDistinct("repository").alias("unique_repos"),
            F.min("collected_at").alias("first_collection"),
            F.max("collected_at").alias("last_collection"),
        )

    return (
        profile("deployments", deployments)
        .unionByName(profile("pull_requests", pull_requests))
        .unionByName(profile("incidents", incidents))
    )


def freshness_counts(
    deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, metrics: DataFrame, as_of
) -> DataFrame:
    """Rows collected in the last five minutes per fact; rollup rows calculated in the last minute."""
    five = F.lit(_since(as_of, 5 / 60))
    one = F.lit(_since(as_of, 1 / 60))

    def recent(name: str, df: DataFrame, col: str, since: Column) -> DataFrame:
        return df.agg(F.lit(name).alias("table"), _count_if(F.col(col) >= since).alias("recent_rows"))

    return (
        recent("deployments", deployments, "collected_at", five)
        .unionByName(recent("pull_requests", pull_requests, "collected_at", five))
        .unionByName(recent("incidents", incidents, "collected_at", five))
        .unionByName(recent("deployment_metrics_daily", metrics, "calculated_at", one))
    )


def incidents_by_state(incidents: DataFrame) -> DataFrame:
    """Incident counts by folded state."""
    return incidents.groupBy(fold("state").alias("state")).agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------
# Correlation checks
# --------------------------------------------------------------------------


def pr_correlation_rate(pull_requests: DataFrame, deployments: DataFrame, count: str = "deployments") -> DataFrame:
    """Distinct PRs, matched deployments (or PRs), their difference and percentage.

    ``count="deployments"`` counts distinct matched deployments, so the rate
    can pass 100 and the undeployed figure can be negative; ``count="prs"``
    counts PRs with at least one match.
    """
    if count not in ("deployments", "prs"):
        raise ValueError("count must be 'deployments' or 'prs'")
    d = deployments.select(F.col("commit_sha"), F.col("deployment_id"))
    p = pull_requests.select("repository", "pr_number", "merge_commit_sha")
    joined = p.join(d, p["merge_commit_sha"] == d["commit_sha"], "left")
    if count == "deployments":
        matched = F.countDistinct("deployment_id")
    else:
        matched = F.countDistinct(F.when(F.col("deployment_id").isNotNull(), F.col("repository")), F.col("pr_number"))
    agg = joined.agg(F.countDistinct("repository", "pr_number").alias("total_prs"), matched.alias("prs_with_deployments"))
    return agg.select(
        "total_prs",
        "prs_with_deployments",
        (F.col("total_prs") - F.col("prs_with_deployments")).alias("undeployed_prs"),
        percent("prs_with_deployments", "total_prs").alias("correlation_rate"),
    )


def recent_pr_correlation(pull_requests: DataFrame, deployments: DataFrame, as_of, hours: float = 1) -> DataFrame:
    """For PRs collected in the last hour: PRs, deployments reached and distinct merge commits."""
    p = pull_requests.where(F.col("collected_at") >= F.lit(_since(as_of, hours))).select(
        "repository", "pr_number", "merge_commit_sha"
    )
    d = deployments.select("commit_sha", "deployment_id")
    joined = p.join(d, p["merge_commit_sha"] == d["commit_sha"], "left")
    return joined.agg(
        F.countDistinct("repository", "pr_number").alias("pr_count"),
        F.countDistinct("deployment_id").alias("deployment_count"),
        F.countDistinct("merge_commit_sha").alias("unique_commits"),
    )


def recent_incident_correlation(deployments: DataFrame, incidents: DataFrame, as_of, hours: float = 24) -> DataFrame:
    """For deployments of the last day: how many, and distinct incidents in their windows.

    Incidents are flagged by a backward sweep against the recent deployments
    (no deployment-incident pairs are built).
    """
    from cadence.operators.correlate import flag_incidents

    d = deployments.where(F.col("created_at") >= F.lit(_since(as_of, hours))).select(
        "deployment_id", "repository", "created_at"
    )
    i = incidents.where(F.col("created_at") >= F.lit(_since(as_of, hours))).select("repository", "issue_number", "created_at")
    hit = flag_incidents(i, d).where(F.col("has_deployment") == 1)
    counts = hit.agg(F.countDistinct("repository", "issue_number").alias("incident_count"))
    return d.agg(F.countDistinct("deployment_id").alias("deployment_count")).select(
        "deployment_count", counts.select("incident_count").scalar().alias("incident_count")
    )


def daily_cfr(deployments: DataFrame, incidents: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Daily change failure rate per repository for successful production deployments.

    A deployment counts as failed when any incident of its repository was
    opened within 24 hours after it (incidents of any date and state).
    """
    d = deployments.where(
        (F.col("created_at") >= F.lit(_since(as_of, 24 * days)))
        & status_is("status", "SUCCESS")
        & is_production("environment")
    ).select("deployment_id", "repository", "created_at")
    # An incident in a deployment's window is never older than the deployment.
    reachable = incidents.where(F.col("created_at") >= F.lit(_since(as_of, 24 * days)))
    flagged = flag_deployments(d, reachable.select("repository", "created_at"))
    return (
        flagged.groupBy(utc_date("created_at").alias("date"), "repository")
        .agg(
            F.count(F.lit(1)).alias("total_deployments"),
            F.sum("has_incident").cast("long").alias("deployments_with_incidents"),
        )
        .withColumn("cfr_percentage", percent("deployments_with_incidents", "total_deployments"))
        .orderBy(F.col("date").desc(), "repository")
    )


def restore_minutes(incidents: DataFrame) -> DataFrame:
    """Closed incidents with a close time, with ``restore_minutes`` (minute boundaries crossed)."""
    return incidents.where(status_is("state", "closed") & F.col("closed_at").isNotNull()).withColumn(
        "restore_minutes", minutes_between("created_at", "closed_at").cast("long")
    )


def restore_time_by_repository(incidents: DataFrame) -> DataFrame:
    """Per repository: closed incidents; truncated average, minimum and maximum restore minutes."""
    closed = restore_minutes(incidents)
    agg = closed.groupBy("repository").agg(
        F.count(F.lit(1)).alias("closed_incidents"),
        F.sum("restore_minutes").alias("_sum"),
        F.min("restore_minutes").alias("min_restore_minutes"),
        F.max("restore_minutes").alias("max_restore_minutes"),
    )
    avg = F.expr("_sum div closed_incidents")
    return (
        agg.select(
            "repository",
            "closed_incidents",
            avg.cast("long").alias("avg_restore_minutes"),
            round_half_up(avg.cast("decimal(20,0)") / F.lit(60), 2).alias("avg_restore_hours"),
            "min_restore_minutes",
            "max_restore_minutes",
        )
        .orderBy(F.col("avg_restore_minutes").desc(), "repository")
    )


# --------------------------------------------------------------------------
# Top-k and headline counts
# --------------------------------------------------------------------------


def _records(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, times: dict[str, str]) -> DataFrame:
    """Common (fact, repository, record_id, order_time) shape over the three facts."""
    return (
        deployments.select(
            F.lit("deployment").alias("fact"), "repository", F.col("deployment_id").alias("record_id"),
            F.col(times["deployment"]).alias("order_time"),
        )
        .unionByName(
            pull_requests.select(
                F.lit("pull_request").alias("fact"), "repository", F.col("pr_number").cast("string").alias("record_id"),
                F.col(times["pull_request"]).alias("order_time"),
            )
        )
        .unionByName(
            incidents.select(
                F.lit("incident").alias("fact"), "repository", F.col("issue_number").cast("string").alias("record_id"),
                F.col(times["incident"]).alias("order_time"),
            )
        )
    )


def _top(records: DataFrame, partition: list[str], order: list[Column], n: int) -> DataFrame:
    # rank <= n over a window is planned with a per-partition group limit
    # before the shuffle, so only n rows per key and map task move.
    w = Window.partitionBy(*partition).orderBy(*order)
    return (
        records.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("fact", F.col("rank").cast("int"), "repository", "record_id", "order_time")
    )


def _newest(records: DataFrame, n: int) -> DataFrame:
    """The first ``n`` records of each fact: each fact is cut to ``n`` before they are ranked together."""
    order = [F.col("order_time").desc(), F.col("repository").asc(), F.col("record_id").asc()]
    cut = [records.where(F.col("fact") == fact).orderBy(*order).limit(n) for fact in ("deployment", "pull_request", "incident")]
    return _top(cut[0].unionByName(cut[1]).unionByName(cut[2]), ["fact"], order, n)


def latest_per_repository(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, n: int = 50) -> DataFrame:
    """Newest ``n`` records per fact and repository (PRs by merge time)."""
    recs = _records(deployments, pull_requests, incidents, {"deployment": "created_at", "pull_request": "merged_at", "incident": "created_at"})
    return _top(recs, ["fact", "repository"], [F.col("order_time").desc(), F.col("record_id").asc()], n)


def recently_collected(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recently collected rows of each fact."""
    recs = _records(deployments, pull_requests, incidents, {"deployment": "collected_at", "pull_request": "collected_at", "incident": "collected_at"})
    return _newest(recs, n)


def latest_records(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest deployments, merged PRs and incidents (future times included)."""
    recs = _records(deployments, pull_requests, incidents, {"deployment": "created_at", "pull_request": "merged_at", "incident": "created_at"})
    return _newest(recs, n)


def overall_summary(deployments: DataFrame, pull_requests: DataFrame, incidents: DataFrame) -> DataFrame:
    """Five headline counts: the three fact counts, deployed PRs and deployments with incidents."""
    shas = deployments.select(F.col("commit_sha"))
    deployed_prs = pull_requests.join(shas, pull_requests["merge_commit_sha"] == shas["commit_sha"], "left_semi")
    flagged = flag_deployments(deployments.select("deployment_id", "repository", "created_at"), incidents.select("repository", "created_at"))

    def metric(name: str, df: DataFrame, value: Column) -> DataFrame:
        return df.agg(F.lit(name).alias("metric"), F.coalesce(value, F.lit(0)).cast("long").alias("count"))

    return (
        metric("total_deployments", deployments, F.count(F.lit(1)))
        .unionByName(metric("total_prs", pull_requests, F.count(F.lit(1))))
        .unionByName(metric("total_incidents", incidents, F.count(F.lit(1))))
        .unionByName(metric("prs_with_deployments", deployed_prs, F.countDistinct("repository", "pr_number")))
        .unionByName(metric("deployments_with_incidents", flagged, F.countDistinct(F.when(F.col("has_incident") == 1, F.col("deployment_id")))))
    )
