"""Named jobs: each reads the stored tables (or landed feeds) under a root
folder and returns the job's DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``.
Parameters default to the reporting cut-off the landed feeds were polled up
to and to the dashboard's standard slicers; callers pass their own in
production. Jobs that write (collectors, exports, refreshes, streams) write
under a fresh folder inside the shared checkpoint folder of the session.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from cadence.functions.timeutil import instant
from cadence.operators import asof, changelog, correlate, filters, history, measures, merge, normalize, outages, quality, reports, risk, summaries
from cadence.plans import collectors, publish
from cadence.session import ensure_checkpoint_dir, scratch_path
from cadence.sources import pages as page_scans
from cadence.sources.store import TableStore
from cadence.sources.tables import STORED_TABLES, read_table, table_path
from cadence.sources.teams import scan_team_responses as _scan_teams
from cadence.streaming import continuous, ingest, registry

#: Reporting cut-off used when a job is run without an explicit ``as_of``.
DEFAULT_AS_OF = "2026-12-01T00:00:00Z"
#: Calendar period (inclusive UTC dates) over which frequency tiers are judged.
DEFAULT_PERIOD = ("2026-08-03", "2026-11-30")
#: Releases from here on get a risk, learned from the ones before.
DEFAULT_RISK_SINCE = "2026-11-01T00:00:00Z"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _recent(spark: SparkSession, root: str, name: str, as_of, days: float) -> DataFrame:
    """A table's rows from ``days`` before ``as_of`` on; older dates aren't opened."""
    return read_table(spark, root, name, since=instant(as_of) - dt.timedelta(days=days))


def _facts(spark, root):
    return _t(spark, root, "deployments"), _t(spark, root, "pull_requests"), _t(spark, root, "incidents")


def _stored(spark, root) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in STORED_TABLES}


# --------------------------------------------------------------------------
# Summaries and verification queries
# --------------------------------------------------------------------------


def daily_deployment_metrics(spark, root):
    return summaries.daily_deployment_metrics(_t(spark, root, "deployments"))


def deployment_summary(spark, root):
    return summaries.deployment_summary(_t(spark, root, "deployments"))


def pull_request_summary(spark, root, as_of=DEFAULT_AS_OF):
    return summaries.pull_request_summary(_t(spark, root, "pull_request_pages"), as_of)


def incident_summary(spark, root, as_of=DEFAULT_AS_OF):
    return summaries.incident_summary(_t(spark, root, "issue_pages"), as_of)


def collection_profile(spark, root):
    return summaries.collection_profile(*_facts(spark, root))


def freshness_counts(spark, root, as_of=DEFAULT_AS_OF):
    d, p, i = _facts(spark, root)
    return summaries.freshness_counts(d, p, i, _t(spark, root, "deployment_metrics_daily"), as_of)


def recent_deployment_outcomes(spark, root, as_of=DEFAULT_AS_OF):
    return summaries.recent_deployment_outcomes(_recent(spark, root, "deployments", as_of, 7), as_of)


def deployment_totals(spark, root):
    return summaries.deployment_totals(_t(spark, root, "deployments"))


def recent_pr_correlation(spark, root, as_of=DEFAULT_AS_OF):
    return summaries.recent_pr_correlation(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"), as_of)


def recent_incident_correlation(spark, root, as_of=DEFAULT_AS_OF):
    recent = [_recent(spark, root, name, as_of, 1) for name in ("deployments", "incidents")]
    return summaries.recent_incident_correlation(*recent, as_of)


def incidents_by_state(spark, root):
    return summaries.incidents_by_state(_t(spark, root, "incidents"))


def daily_cfr(spark, root, as_of=DEFAULT_AS_OF):
    recent = [_recent(spark, root, name, as_of, 30) for name in ("deployments", "incidents")]
    return summaries.daily_cfr(*recent, as_of)


def restore_time_by_repository(spark, root):
    return summaries.restore_time_by_repository(_t(spark, root, "incidents"))


def overall_summary(spark, root):
    return summaries.overall_summary(*_facts(spark, root))


def pr_correlation_rate(spark, root, count="deployments"):
    return summaries.pr_correlation_rate(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"), count)


def latest_per_repository(spark, root, n=50):
    return summaries.latest_per_repository(*_facts(spark, root), n=n)


def recently_collected(spark, root, n=10):
    return summaries.recently_collected(*_facts(spark, root), n=n)


def latest_records(spark, root, n=10):
    return summaries.latest_records(*_facts(spark, root), n=n)


# --------------------------------------------------------------------------
# Correlation views
# --------------------------------------------------------------------------


def lead_time_analysis(spark, root):
    return correlate.lead_time_analysis(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def lead_time_samples(spark, root, n=10):
    return correlate.lead_time_samples(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"), n)


def production_pr_lead_time(spark, root):
    return correlate.production_pr_lead_time(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def cfr_analysis(spark, root):
    return correlate.cfr_analysis(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def deployment_incidents(spark, root, as_of=DEFAULT_AS_OF, days=7):
    recent = [_recent(spark, root, name, as_of, days) for name in ("deployments", "incidents")]
    return correlate.deployment_incidents(*recent, instant(as_of) - dt.timedelta(days=days))


def production_incident_links(spark, root):
    return correlate.production_incident_links(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def flag_failed_deployments(spark, root):
    return correlate.flag_failed_deployments(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def enrich_with_repository(spark, root):
    return correlate.enrich_with_repository(_t(spark, root, "deployments"), _t(spark, root, "repositories"))


# --------------------------------------------------------------------------
# Measures and tiers
# --------------------------------------------------------------------------


def daily_deployment_rate(spark, root):
    return measures.daily_deployment_rate(_t(spark, root, "deployments"))


def median_lead_time_hours(spark, root):
    return measures.median_lead_time_hours(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def lead_time_tier(spark, root):
    return measures.lead_time_tier(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def deployments_with_incidents(spark, root):
    return measures.deployments_with_incidents(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def total_deployments(spark, root):
    return measures.total_deployments(_t(spark, root, "deployments"))


def cfr_percent(spark, root):
    return measures.cfr_percent(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def cfr_tier(spark, root):
    return measures.cfr_tier(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def median_mttr_hours(spark, root):
    return measures.median_mttr_hours(_t(spark, root, "incidents"))


def mean_mttr_hours(spark, root):
    return measures.mean_mttr_hours(_t(spark, root, "incidents"))


def mttr_tier(spark, root):
    return measures.mttr_tier(_t(spark, root, "incidents"))


def deployment_frequency_tier(spark, root, period=DEFAULT_PERIOD):
    return measures.deployment_frequency_tier(_t(spark, root, "deployments"), *period)


def deployment_based_mttr(spark, root):
    return measures.deployment_based_mttr(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


# --------------------------------------------------------------------------
# Report datasets
# --------------------------------------------------------------------------


def scorecard(spark, root, period=DEFAULT_PERIOD):
    return reports.scorecard(*_facts(spark, root), period)


def weekly_scorecard(spark, root):
    return reports.weekly_scorecard(*_facts(spark, root))


def deployment_trend(spark, root):
    return reports.deployment_trend(_t(spark, root, "deployments"))


def deployment_breakdown(spark, root):
    return reports.deployment_breakdown(_t(spark, root, "deployments"))


def deployment_success_rate(spark, root):
    return reports.deployment_success_rate(_t(spark, root, "deployments"))


def lead_time_trend(spark, root):
    return reports.lead_time_trend(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def lead_time_histogram(spark, root, lo=0, hi=168, bins=7):
    return reports.lead_time_histogram(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"), lo, hi, bins)


def lead_time_by_repository(spark, root):
    return reports.lead_time_by_repository(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def cfr_trend(spark, root):
    return reports.cfr_trend(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def cfr_by_repository(spark, root):
    return reports.cfr_by_repository(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def cfr_by_product(spark, root):
    return reports.cfr_by_product(_t(spark, root, "deployments"), _t(spark, root, "incidents"))


def incident_details(spark, root):
    return reports.incident_details(_t(spark, root, "incidents"), _t(spark, root, "deployments"))


def mttr_trend(spark, root):
    return reports.mttr_trend(_t(spark, root, "incidents"))


def mttr_by_repository(spark, root):
    return reports.mttr_by_repository(_t(spark, root, "incidents"))


def incident_timeline(spark, root):
    return reports.incident_timeline(_t(spark, root, "incidents"))


def team_scorecard(spark, root):
    return reports.team_scorecard(*_facts(spark, root), _t(spark, root, "repositories"))


def weekly_team_scorecard(spark, root):
    return reports.weekly_team_scorecard(*_facts(spark, root), _t(spark, root, "repositories"))


def executive_dashboard(
    spark, root, dates=("2026-09-01", "2026-11-30"), repositories=(), environments=("production",), products=("checkout", "payments api")
):
    sliced = filters.apply_slicers(
        *_facts(spark, root), dates=dates, repositories=list(repositories), environments=list(environments), products=list(products)
    )
    return reports.executive_dashboard(sliced, dates)


def delivery_stages(spark, root):
    return reports.delivery_stages(_t(spark, root, "pull_requests"), _t(spark, root, "deployments"))


def status_history(spark, root):
    return history.status_history(_t(spark, root, "deployment_pages"), _t(spark, root, "issue_pages"))


def audit_stored_records(spark, root, base_branch="main"):
    """Stored deployments, PRs and incidents that are missing or outdated against the landed feeds."""
    deployments = normalize.normalize_deployments(_t(spark, root, "deployment_pages"), with_order=True).where("commit_sha is not null")
    merged = filters.filter_merged_prs(normalize.normalize_pull_requests(_t(spark, root, "pull_request_pages"), with_order=True), base_branch)
    incidents = filters.filter_incident_labels(normalize.incident_rows(_t(spark, root, "issue_pages"), with_order=True))
    d, p, i = _facts(spark, root)
    return (
        history.stale_records(d, deployments, "deployment", ["deployment_id"], "status")
        .unionByName(history.stale_records(p, merged, "pull_request", ["repository", "pr_number"], "merge_commit_sha"))
        .unionByName(history.stale_records(i, incidents, "incident", ["repository", "issue_number"], "state"))
    )


# --------------------------------------------------------------------------
# Filters and slicers
# --------------------------------------------------------------------------


def filter_environments(spark, root, envs="production, staging"):
    return filters.filter_environments(_t(spark, root, "deployments"), envs)


def within_lookback(spark, root, column="created_at", span_hours=24, as_of=DEFAULT_AS_OF):
    return filters.within_lookback(_t(spark, root, "deployments"), column, span_hours, as_of)


def filter_merged_prs(spark, root, base_branch="main"):
    return filters.filter_merged_prs(page_scans.scan_pull_request_pages(_t(spark, root, "pull_request_pages")), base_branch)


def filter_incident_labels(spark, root):
    issues = page_scans.scan_issue_pages(_t(spark, root, "issue_pages"))
    return filters.filter_incident_labels(issues).select("page_id", "repository", "issue_number", "labels")


def apply_slicers(
    spark,
    root,
    dates=("2026-11-01", "2026-11-30"),
    repositories=("meridian-works/core-platform", "meridian-works/storefront-web"),
    environments=("production",),
    products=("checkout",),
):
    sliced = filters.apply_slicers(
        *_facts(spark, root), dates=dates, repositories=list(repositories), environments=list(environments), products=list(products)
    )
    return filters.sliced_records(sliced)


def extract_form_field(spark, root):
    return filters.extract_form_field(_t(spark, root, "issue_pages"))


# --------------------------------------------------------------------------
# Scans and normalization of landed feeds
# --------------------------------------------------------------------------


def scan_deployment_pages(spark, root):
    return page_scans.scan_deployment_pages(_t(spark, root, "deployment_pages"))


def scan_pull_request_pages(spark, root):
    return page_scans.scan_pull_request_pages(_t(spark, root, "pull_request_pages"))


def scan_issue_pages(spark, root):
    return page_scans.scan_issue_pages(_t(spark, root, "issue_pages"))


def scan_team_responses(spark, root):
    return _scan_teams(_t(spark, root, "team_responses"))


def failed_pages(spark, root, strict=False):
    return page_scans.failed_pages(
        {
            "deployments": _t(spark, root, "deployment_pages"),
            "pull_requests": _t(spark, root, "pull_request_pages"),
            "issues": _t(spark, root, "issue_pages"),
        },
        strict=strict,
    )


def normalize_deployments(spark, root):
    return normalize.normalize_deployments(_t(spark, root, "deployment_pages"))


def normalize_pull_requests(spark, root):
    return normalize.normalize_pull_requests(_t(spark, root, "pull_request_pages"))


def normalize_incidents(spark, root):
    return normalize.normalize_incidents(_t(spark, root, "issue_pages"))


def constraint_violations(spark, root):
    return quality.constraint_violations(
        deployments=normalize.normalize_deployments(_t(spark, root, "deployment_pages")),
        pull_requests=normalize.normalize_pull_requests(_t(spark, root, "pull_request_pages")),
        incidents=normalize.incident_rows(_t(spark, root, "issue_pages")),
    )


# --------------------------------------------------------------------------
# Releases and what came of them
# --------------------------------------------------------------------------


def incident_triage(spark, root):
    """For each incident, the production release that most likely caused it and the commit to roll back to."""
    deployments, pull_requests, incidents = _facts(spark, root)
    return asof.incident_triage(incidents, deployments, pull_requests)


def rework_rate(spark, root):
    """Share of production releases that were fixes of an incident, per repository and month."""
    deployments, _, incidents = _facts(spark, root)
    return asof.rework_rate(deployments, incidents)


def release_risk(spark, root, since=DEFAULT_RISK_SINCE):
    """How likely each production release from ``since`` on is to cause an incident."""
    ensure_checkpoint_dir(spark)
    deployments, _, incidents = _facts(spark, root)
    return risk.release_risk(deployments, incidents, since)


def release_changelog(spark, root):
    """The pull requests that each production release shipped first, and those still waiting."""
    deployments, pull_requests, _ = _facts(spark, root)
    return changelog.release_changelog(deployments, pull_requests)


def service_availability(spark, root):
    """Outages, downtime and availability per repository and month."""
    return outages.service_availability(_t(spark, root, "incidents"))


# --------------------------------------------------------------------------
# Merges
# --------------------------------------------------------------------------


def merge_deployments(spark, root):
    obs = normalize.normalize_deployments(_t(spark, root, "deployment_pages"), with_order=True)
    return merge.merge_deployments(_t(spark, root, "deployments"), obs, update_status=True)


def merge_pull_requests(spark, root, base_branch="main"):
    obs = filters.filter_merged_prs(normalize.normalize_pull_requests(_t(spark, root, "pull_request_pages"), with_order=True), base_branch)
    return merge.merge_pull_requests(_t(spark, root, "pull_requests"), obs)


def merge_incidents(spark, root):
    obs = filters.filter_incident_labels(normalize.incident_rows(_t(spark, root, "issue_pages"), with_order=True))
    return merge.merge_incidents(_t(spark, root, "incidents"), obs)


def merge_repositories(spark, root, as_of=DEFAULT_AS_OF):
    nodes = page_scans.scan_deployment_pages(_t(spark, root, "deployment_pages"))
    recent = filters.within_lookback(nodes, "created_at", 24, as_of)
    teams = merge.repository_teams(_t(spark, root, "team_responses"))
    return merge.merge_repositories(_t(spark, root, "repositories"), recent.select("repository"), teams, as_of)


def merge_daily_metrics(spark, root, as_of=DEFAULT_AS_OF):
    return merge.merge_daily_metrics(_t(spark, root, "deployment_metrics_daily"), _recent(spark, root, "deployments", as_of, 1), as_of)


def repository_teams(spark, root):
    return merge.repository_teams(_t(spark, root, "team_responses"))


# --------------------------------------------------------------------------
# Collectors and publishing (these write under the checkpoint folder)
# --------------------------------------------------------------------------


def _store(spark, root, destination) -> TableStore:
    """The tables that runs keep in ``destination`` (by default a fresh folder), and before the first run those in ``root``."""
    return TableStore(spark, destination or scratch_path(spark, "collected"), lambda name: _t(spark, root, name))


def _deployment_run(spark, root, store, as_of, environments=""):
    return collectors.collect_deployments(
        _t(spark, root, "deployment_pages"), _t(spark, root, "team_responses"), store.read("deployments"), store.read("repositories"),
        store.read("deployment_metrics_daily"), as_of, environments=environments, workdir=scratch_path(spark, "collect-deployments"),
    )


def _pull_request_run(spark, root, store, as_of, base_branch="main", deployments=None):
    deployments = store.read("deployments") if deployments is None else deployments
    return collectors.collect_pull_requests(
        _t(spark, root, "pull_request_pages"), store.read("pull_requests"), deployments, as_of, base_branch,
        workdir=scratch_path(spark, "collect-pull-requests"),
    )


def _incident_run(spark, root, store, as_of, deployments=None):
    deployments = store.read("deployments") if deployments is None else deployments
    return collectors.collect_incidents(
        _t(spark, root, "issue_pages"), store.read("incidents"), deployments, as_of, workdir=scratch_path(spark, "collect-incidents")
    )


def collect_deployments(spark, root, as_of=DEFAULT_AS_OF, environments="", destination=None):
    """Collect landed deployments into the tables kept in ``destination``, with the registry and the daily rollup."""
    store = _store(spark, root, destination)
    collectors.store_results(store, {"deployments": _deployment_run(spark, root, store, as_of, environments)})
    return store.read("deployments")


def collect_pull_requests(spark, root, as_of=DEFAULT_AS_OF, base_branch="main", destination=None):
    """Collect landed pull requests into the table kept in ``destination``."""
    store = _store(spark, root, destination)
    collectors.store_results(store, {"pull_requests": _pull_request_run(spark, root, store, as_of, base_branch)})
    return store.read("pull_requests")


def collect_incidents(spark, root, as_of=DEFAULT_AS_OF, destination=None):
    """Collect landed incidents into the table kept in ``destination``."""
    store = _store(spark, root, destination)
    collectors.store_results(store, {"incidents": _incident_run(spark, root, store, as_of)})
    return store.read("incidents")


def run_collection_cycle(spark, root, as_of=DEFAULT_AS_OF, period=DEFAULT_PERIOD, destination=None):
    """Collect all three feeds in one step, then report each repository's delivery metrics from the new tables.

    All tables in ``destination`` become visible together, so readers and the
    metrics never mix old and new ones. A cycle that fails changes nothing
    that they see, and one that is repeated changes nothing at all.
    """
    store = _store(spark, root, destination)
    deployed = _deployment_run(spark, root, store, as_of)
    collectors.store_results(store, {
        "deployments": deployed,
        "pull_requests": _pull_request_run(spark, root, store, as_of, deployments=deployed.table),
        "incidents": _incident_run(spark, root, store, as_of, deployments=deployed.table),
    })
    facts = [store.read(name) for name in ("deployments", "pull_requests", "incidents")]
    return reports.scorecard(*facts, period)


def export_reporting_tables(spark, root, destination=None):
    """Export the stored tables; a rerun into the same ``destination`` replaces the copy that readers see."""
    return publish.export_reporting_tables(_stored(spark, root), destination or scratch_path(spark, "export"))


def register_views(spark, root):
    names = publish.register_views(spark, _stored(spark, root))
    parts = [spark.sql(f"SELECT '{name}' AS view, count(*) AS row_count FROM {name}") for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def refresh_report_datasets(spark, root, period=DEFAULT_PERIOD, destination=None):
    tables = {name: _t(spark, root, name) for name in ("deployments", "pull_requests", "incidents", "repositories")}
    written = publish.refresh_report_datasets(tables, destination or scratch_path(spark, "reports"), period)
    return written.select("dataset", "rows")


# --------------------------------------------------------------------------
# Streams (run with availableNow over everything landed, then read back)
# --------------------------------------------------------------------------


def _stream_dirs(spark, purpose, destination):
    """Output and checkpoint of a stream; a stopped one goes on where ``destination`` is the same."""
    base = destination or scratch_path(spark, purpose)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def stream_ingest_deployments(spark, root, destination=None):
    """The deployments table after all landed pages; the refreshed registry and daily rollup are kept beside it."""
    out, ckpt = _stream_dirs(spark, "stream-deployments", destination)
    return ingest.run_ingest(
        spark, "deployments", table_path(root, "deployment_pages"), _t(spark, root, "deployments"), out, ckpt,
        teams=_t(spark, root, "team_responses"), repositories=_t(spark, root, "repositories"), daily_metrics=_t(spark, root, "deployment_metrics_daily"),
    )


def stream_ingest_pull_requests(spark, root, destination=None):
    out, ckpt = _stream_dirs(spark, "stream-pull-requests", destination)
    return ingest.run_ingest(spark, "pull_requests", table_path(root, "pull_request_pages"), _t(spark, root, "pull_requests"), out, ckpt)


def stream_ingest_incidents(spark, root, destination=None):
    out, ckpt = _stream_dirs(spark, "stream-incidents", destination)
    return ingest.run_ingest(spark, "incidents", table_path(root, "issue_pages"), _t(spark, root, "incidents"), out, ckpt)


def stream_ingest_team_registry(spark, root, destination=None):
    """The repository registry, kept current from an older copy as deployment pages and team lookups land."""
    out, ckpt = _stream_dirs(spark, "stream-registry", destination)
    return registry.run_registry(
        spark, table_path(root, "deployment_pages"), table_path(root, "team_responses"), _t(spark, root, "registry_snapshot"), out, ckpt
    )


def stream_dedup_deployments(spark, root, destination=None):
    out, ckpt = _stream_dirs(spark, "stream-dedup", destination)
    continuous.start_dedup_deployments(spark, table_path(root, "deployment_pages"), out, ckpt).awaitTermination()
    return continuous.read_deduped(spark, out)


def stream_daily_metrics(spark, root, destination=None):
    out, ckpt = _stream_dirs(spark, "stream-daily", destination)
    return continuous.run_daily_metrics(spark, table_path(root, "deployment_pages"), out, ckpt)


def stream_deployment_incidents(spark, root, destination=None):
    out, ckpt = _stream_dirs(spark, "stream-pairs", destination)
    return continuous.run_deployment_incidents(
        spark, table_path(root, "deployment_pages"), table_path(root, "issue_pages"), out, ckpt
    )
