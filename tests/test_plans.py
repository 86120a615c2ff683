"""Plan checks: no Python UDFs, no cartesian products, filters reach the scan."""

import contextlib
import io
import re

import pytest

import compare
from cadence.plans import jobs
from cadence.sources.tables import read_table, table_path, write_table

BATCH_JOBS = [
    "daily_cfr", "scorecard", "weekly_scorecard", "cfr_analysis", "deployment_incidents", "production_incident_links",
    "flag_failed_deployments", "overall_summary", "incident_details", "cfr_by_product", "deployment_based_mttr",
    "lead_time_analysis", "lead_time_by_repository", "incident_timeline", "merge_deployments", "merge_pull_requests",
    "merge_incidents", "merge_repositories", "merge_daily_metrics", "latest_per_repository", "constraint_violations",
    "deployment_breakdown", "team_scorecard", "apply_slicers", "recent_incident_correlation",
]


def plan_text(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_cartesian(spark, name):
    text = plan_text(getattr(jobs, name)(spark, compare.data_root("sf0.001")), "simple")
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_lookback_reaches_the_scan(spark):
    text = plan_text(jobs.daily_cfr(spark, compare.data_root("sf0.001")))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in text


@pytest.fixture(scope="module")
def dated_root(spark, tmp_path_factory):
    """The small tables, with deployments and incidents in folders by date."""
    source, root = compare.data_root("sf0.001"), str(tmp_path_factory.mktemp("dated"))
    for name in ("deployments", "incidents"):
        write_table(read_table(spark, source, name), table_path(root, name), name)
    write_table(read_table(spark, source, "deployment_metrics_daily"), table_path(root, "deployment_metrics_daily"), "deployment_metrics_daily")
    return root


@pytest.mark.parametrize("name, first", [
    ("daily_cfr", "2026-11-01"), ("recent_deployment_outcomes", "2026-11-24"), ("deployment_incidents", "2026-11-24"),
    ("recent_incident_correlation", "2026-11-30"), ("merge_daily_metrics", "2026-11-30"),
])
def test_recent_reads_open_only_their_dates(spark, dated_root, name, first):
    found = getattr(jobs, name)(spark, dated_root)
    filters = re.findall(r"PartitionFilters: \[(.*)\]", plan_text(found))
    assert filters and all(re.search(rf"created_date#\d+ >= {first}", f) for f in filters if "created_date" in f)
    assert any("created_date" in f for f in filters)
    assert compare.spark_rows(found) == compare.spark_rows(getattr(jobs, name)(spark, compare.data_root("sf0.001")))


def test_projection_is_pruned(spark):
    text = plan_text(jobs.total_deployments(spark, compare.data_root("sf0.001")))
    assert "ReadSchema: struct<repository:string>" in text


def test_window_join_uses_bucket_keys(spark):
    text = plan_text(jobs.cfr_analysis(spark, compare.data_root("sf0.001")), "simple")
    assert "_bucket" in text and "repository" in text


def test_merge_moves_no_stored_row_for_a_small_batch(spark):
    from cadence.operators import merge
    from cadence.sources.tables import read_table

    stored = read_table(spark, compare.data_root("sf0.001"), "pull_requests")
    batch = stored.limit(5).selectExpr("*", "1L as page_id", "0 as repo_pos", "0 as node_pos")
    merged = merge.merge_pull_requests(stored, batch)
    merged.collect()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan.split("== Initial Plan ==")[0]
