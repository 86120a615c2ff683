"""The three collectors as batch plans over landed pages.

Each collector turns the pages landed since the last run into the new stored
table, plus the side outputs the run must produce (quarantined pages,
constraint violations, summaries, correlation counts, and for deployments the
repository registry and the daily rollup). Everything is returned lazily in a
:class:`CollectorResult`; :func:`store_results` persists it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.labels import is_incident_labelled
from cadence.functions.timeutil import instant
from cadence.operators import merge, quality, summaries
from cadence.operators.filters import filter_environments, filter_merged_prs
from cadence.operators.normalize import incident_rows, normalize_deployments, normalize_pull_requests
from cadence.sources.pages import failed_pages
from cadence.sources.store import TableStore

log = logging.getLogger(__name__)

#: Outputs of a run that are kept as reports beside the tables.
REPORTS = ("quarantined", "violations", "summary", "correlation")


@dataclasses.dataclass
class CollectorResult:
    """Outputs of one collector run.

    ``table`` is the whole new stored table (lazy); ``changes`` holds only the
    rows that are new or re-evaluated, which is all a run has to write.
    """

    as_of: object
    table: DataFrame
    changes: DataFrame
    quarantined: DataFrame
    summary: DataFrame
    violations: DataFrame | None = None
    correlation: DataFrame | None = None
    repositories: DataFrame | None = None
    daily_metrics: DataFrame | None = None


def _since(as_of, hours: float) -> dt.datetime:
    return instant(as_of) - dt.timedelta(hours=hours)


def _materialize(df: DataFrame, workdir: str | None, name: str) -> DataFrame:
    """Write ``df`` once under ``workdir`` and read it back, so every output of a
    run reads the parsed rows instead of parsing the pages again (and the
    run's lineage is cut there). Without a workdir the plan stays lazy."""
    if workdir is None:
        return df
    path = os.path.join(workdir, f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _earliest(deployments: DataFrame) -> DataFrame:
    """The earliest observation of each deployment."""
    row = F.struct(*[F.col(c) for c in deployments.columns])
    order = F.struct(*[F.col(c) for c in merge.OBSERVATION_ORDER])
    return deployments.groupBy("deployment_id").agg(F.min_by(row, order).alias("r")).select("r.*")


def collect_deployments(
    pages: DataFrame,
    team_responses: DataFrame,
    deployments: DataFrame,
    repositories: DataFrame,
    daily_metrics: DataFrame,
    as_of,
    environments: str = "",
    lookback_hours: float = 24,
    update_status: bool = False,
    whole_days: bool = False,
    workdir: str | None = None,
) -> CollectorResult:
    """Deployment collector: insert unseen deployments (first observation wins).

    Nodes created within the lookback and in the environment allow-list are
    normalized; nodes without a commit are reported as violations and not
    stored. Deployed repositories are registered with their teams, and the
    daily rollup is refreshed for the last 24 hours of the new table.
    """
    obs = normalize_deployments(pages, with_order=True)
    obs = obs.where(F.col("created_at") >= F.lit(_since(as_of, lookback_hours)))
    obs = _materialize(filter_environments(obs, environments), workdir, "observations")
    table = merge.merge_deployments(deployments, obs, update_status=update_status)
    changes = merge.merge_deployments(deployments, obs, update_status=update_status, changes_only=True)
    teams = merge.repository_teams(team_responses)
    repos = merge.merge_repositories(repositories, obs.select("repository"), teams, as_of)
    metrics = merge.merge_daily_metrics(daily_metrics, table, as_of, whole_days=whole_days)
    return CollectorResult(
        as_of=as_of,
        table=table,
        changes=changes,
        quarantined=failed_pages({"deployments": pages}),
        summary=summaries.deployment_summary(_earliest(obs.where(F.col("commit_sha").isNotNull()))),
        violations=quality.constraint_violations(deployments=obs),
        repositories=repos,
        daily_metrics=metrics,
    )


def collect_pull_requests(
    pages: DataFrame,
    pull_requests: DataFrame,
    deployments: DataFrame,
    as_of,
    base_branch: str = "main",
    lookback_hours: float = 48,
    workdir: str | None = None,
) -> CollectorResult:
    """Lead-time collector: upsert merged PRs of the tracked branch, latest observation wins."""
    obs = normalize_pull_requests(pages, with_order=True)
    obs = _materialize(obs.where(F.col("merged_at") >= F.lit(_since(as_of, lookback_hours))), workdir, "observations")
    kept = filter_merged_prs(obs, base_branch)
    table = merge.merge_pull_requests(pull_requests, kept)
    return CollectorResult(
        as_of=as_of,
        table=table,
        changes=merge.merge_pull_requests(pull_requests, kept, changes_only=True),
        quarantined=failed_pages({"pull_requests": pages}),
        summary=summaries.pull_request_summary(pages, as_of, base_branch, lookback_hours),
        violations=quality.constraint_violations(pull_requests=kept),
        correlation=summaries.recent_pr_correlation(table, deployments, as_of),
    )


def collect_incidents(
    pages: DataFrame,
    incidents: DataFrame,
    deployments: DataFrame,
    as_of,
    lookback_hours: float = 24,
    workdir: str | None = None,
) -> CollectorResult:
    """Incident collector: upsert production incidents; closes and reopenings are applied."""
    obs = incident_rows(pages, with_order=True)
    obs = obs.where((F.col("created_at") >= F.lit(_since(as_of, lookback_hours))) & is_incident_labelled("labels"))
    obs = _materialize(obs, workdir, "observations")
    table = merge.merge_incidents(incidents, obs)
    return CollectorResult(
        as_of=as_of,
        table=table,
        changes=merge.merge_incidents(incidents, obs, changes_only=True),
        quarantined=failed_pages({"issues": pages}),
        summary=summaries.incident_summary(pages, as_of, lookback_hours),
        violations=quality.constraint_violations(incidents=obs),
        correlation=summaries.recent_incident_correlation(deployments, table, as_of),
    )


def store_results(store: TableStore, results: dict[str, CollectorResult]) -> None:
    """Write the tables of one or more collector runs in one step, with their reports, and log the counts.

    ``results`` is keyed by the table that each collector keeps. Quarantined
    pages, violations, summaries and correlation counts go to the store's
    reports.
    """
    tables, reports = {}, {}
    for name, result in results.items():
        tables[name] = (result.table, result.changes)
        if result.repositories is not None:
            tables["repositories"] = (result.repositories, result.repositories)
        if result.daily_metrics is not None:
            refreshed = result.daily_metrics.where(F.col("calculated_at") == F.lit(instant(result.as_of)))
            tables["deployment_metrics_daily"] = (result.daily_metrics, refreshed)
        reports |= {f"{name}/{report}": df for report in REPORTS if (df := getattr(result, report)) is not None}
    path = store.commit(tables, reports)
    for name in results:
        written = {report: reports[f"{name}/{report}"].schema for report in REPORTS if f"{name}/{report}" in reports}
        counts = {report: logged_counts(store.spark.read.schema(schema).parquet(f"{path}/{name}/{report}"), report) for report, schema in written.items()}
        log.info("%s: %s; reports in %s", name, "; ".join(f"{report}: {count}" for report, count in counts.items()), path)


def logged_counts(report: DataFrame, kind: str) -> str:
    """A report in a line: the overall counts of a summary, the counts of a correlation, or a number of rows."""
    if kind == "summary":
        return ", ".join(f"{row['dimension']} {row['count']}" for row in report.where("value IS NULL AND dimension NOT IN ('repository', 'status', 'state')").collect())
    if kind == "correlation":
        return ", ".join(f"{name} {n}" for name, n in report.first().asDict().items())
    return f"{report.count()} rows"
