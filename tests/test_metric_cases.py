"""Hand-sized cases for the metric semantics: minute boundaries, truncated
averages, decimal rounding, the two CFR populations and the rollup window.

All records are made up for the test; times are March 2024, UTC.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cadence.operators import correlate, measures, merge, summaries
from cadence.sources import schemas

AS_OF = "2024-03-10T12:00:00Z"


def t(day, clock):
    h, m, s = (int(x) for x in clock.split(":"))
    return dt.datetime(2024, 3, day, h, m, s, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def facts(spark):
    d = [
        ("D1", "acme/api", "production", "a", t(8, "10:00:59"), "dev", "SUCCESS", t(8, "10:10:00"), t(8, "10:05:00")),
        ("D2", "acme/api", "staging", "a", t(8, "09:00:00"), "dev", "SUCCESS", t(8, "09:10:00"), t(8, "09:05:00")),
        ("D3", "acme/api", "production", "b", t(9, "09:00:00"), "dev", "SUCCESS", t(9, "09:10:00"), t(9, "09:05:00")),
        ("D4", "acme/web", "production", "c", t(9, "13:00:00"), "dev", "ERROR", t(9, "13:10:00"), t(9, "13:05:00")),
        ("D5", "acme/web", "production", "d", t(9, "11:00:00"), "dev", "SUCCESS", t(9, "11:10:00"), t(9, "11:05:00")),
        ("D6", "acme/web", "production", "e", t(10, "08:00:00"), "dev", "pending", None, t(10, "08:05:00")),
    ]
    p = [
        (1, "acme/api", "PR 1", "dev", t(7, "12:00:00"), t(8, "08:00:00"), "a", "main", t(7, "10:00:00"), t(8, "08:05:00")),
        (2, "acme/api", "PR 2", "dev", t(9, "08:00:30"), t(9, "08:30:00"), "b", "main", None, t(9, "08:35:00")),
        (3, "acme/web", "PR 3", "dev", t(9, "07:30:00"), t(9, "08:00:00"), "z", "main", t(9, "07:00:00"), t(9, "08:05:00")),
    ]
    labels = ["incident", "production"]
    i = [
        (10, "acme/api", "Incident 10", t(9, "10:00:59"), t(9, "10:31:00"), "closed", labels, "checkout", "dev", "u10", t(9, "11:00:00")),
        (11, "acme/api", "Incident 11", t(9, "10:01:00"), t(9, "11:01:00"), "closed", labels, "checkout", "dev", "u11", t(9, "11:00:00")),
        (12, "acme/web", "Incident 12", t(9, "10:59:59"), None, "open", labels, None, "dev", "u12", t(9, "11:00:00")),
    ]
    return (
        spark.createDataFrame(d, schemas.DEPLOYMENTS),
        spark.createDataFrame(p, schemas.PULL_REQUESTS),
        spark.createDataFrame(i, schemas.INCIDENTS),
    )


def test_lead_time_counts_minute_boundaries(facts):
    d, p, _ = facts
    rows = correlate.lead_time_analysis(p, d).select("pr_number", "deployment_id", "lead_time_minutes").collect()
    got = sorted((r.pr_number, r.deployment_id, r.lead_time_minutes) for r in rows)
    assert got == [(1, "D1", 1440), (1, "D2", 1380), (2, "D3", 60), (3, None, None)]


def test_cfr_view_window_is_inclusive(facts):
    d, _, i = facts
    rows = correlate.cfr_analysis(d, i).select("deployment_id", "issue_number", "minutes_after_deployment", "hours_after_deployment").collect()
    got = sorted((r.deployment_id, r.issue_number or 0, r.minutes_after_deployment, r.hours_after_deployment) for r in rows)
    assert got == [
        ("D1", 10, 1440, Decimal("24.00")),
        ("D3", 10, 60, Decimal("1.00")),
        ("D3", 11, 61, Decimal("1.02")),
        ("D5", 0, None, None),
    ]


def test_summary_counts_failure_only(facts):
    d, _, _ = facts
    rows = {(r.dimension, r.value): r["count"] for r in summaries.deployment_summary(d).collect()}
    assert rows[("total", None)] == 6
    assert rows[("successful", None)] == 4
    assert rows[("failed", None)] == 0


def test_summary_of_empty_table(spark):
    empty = spark.createDataFrame([], schemas.DEPLOYMENTS)
    rows = [tuple(r) for r in summaries.deployment_summary(empty).collect()]
    assert rows == [("total", None, 0)]


def test_pr_correlation_rate_both_counts(facts):
    d, p, _ = facts
    r = summaries.pr_correlation_rate(p, d).first()
    assert (r.total_prs, r.prs_with_deployments, r.undeployed_prs, r.correlation_rate) == (3, 3, 0, Decimal("100.00"))
    r = summaries.pr_correlation_rate(p, d, count="prs").first()
    assert (r.total_prs, r.prs_with_deployments, r.undeployed_prs, r.correlation_rate) == (3, 2, 1, Decimal("66.67"))


def test_daily_cfr(facts):
    d, _, i = facts
    rows = [tuple(r) for r in summaries.daily_cfr(d, i, AS_OF).collect()]
    assert rows == [
        (dt.date(2024, 3, 9), "acme/api", 1, 1, Decimal("100.00")),
        (dt.date(2024, 3, 9), "acme/web", 1, 0, Decimal("0.00")),
        (dt.date(2024, 3, 8), "acme/api", 1, 1, Decimal("100.00")),
    ]


def test_restore_average_truncates(facts):
    _, _, i = facts
    r = summaries.restore_time_by_repository(i).first()
    assert tuple(r) == ("acme/api", 2, 45, Decimal("0.75"), 31, 60)


def test_measures(facts):
    d, p, i = facts
    assert measures.daily_deployment_rate(d, by=[]).first().daily_rate == 2.0
    lead = measures.median_lead_time_hours(p, d, by=[]).first()
    assert lead.median_lead_time_hours == 23.0
    cfr = measures.cfr_percent(d, i, by=[]).first()
    assert (cfr.total_deployments, cfr.deployments_with_incidents) == (6, 2)
    assert cfr.cfr_percent == pytest.approx(100 / 3)
    tiers = measures.cfr_tier(d, i, by=[]).first()
    assert tiers.tier == "Low"
    mttr = measures.median_mttr_hours(i, by=[]).first()
    assert mttr.median_mttr_hours == pytest.approx(45.5 / 60)


def test_tiers_and_no_data(facts, spark):
    d, p, i = facts
    lead = {r.repository: (r.tier, r.label) for r in measures.lead_time_tier(p, d).collect()}
    assert lead["acme/api"] == ("Elite", "Elite (<1 day)")
    assert lead["acme/web"] == ("No Data", "No Data")
    mttr = {r.repository: r.tier for r in measures.mttr_tier(i).collect()}
    assert mttr == {"acme/api": "Elite", "acme/web": "No Data"}


def test_rollup_window(facts):
    d, _, _ = facts
    empty = d.sparkSession.createDataFrame([], schemas.DEPLOYMENT_METRICS_DAILY)
    rolling = merge.merge_daily_metrics(empty, d, AS_OF)
    web = [r for r in rolling.collect() if r.repository == "acme/web" and r.date == dt.date(2024, 3, 9)]
    assert [(r.total_deployments, r.successful_deployments, r.failed_deployments) for r in web] == [(1, 0, 1)]
    whole = merge.merge_daily_metrics(empty, d, AS_OF, whole_days=True)
    web = [r for r in whole.collect() if r.repository == "acme/web" and r.date == dt.date(2024, 3, 9)]
    assert [(r.total_deployments, r.successful_deployments, r.failed_deployments) for r in web] == [(2, 1, 1)]


def test_overall_summary(facts):
    d, p, i = facts
    got = {r.metric: r["count"] for r in summaries.overall_summary(d, p, i).collect()}
    assert got == {
        "total_deployments": 6,
        "total_prs": 3,
        "total_incidents": 3,
        "prs_with_deployments": 2,
        "deployments_with_incidents": 2,
    }


@pytest.mark.parametrize("bucket_hours", [24, 6, 1, 0.25])
def test_window_pairs_independent_of_bucket_width(facts, bucket_hours):
    d, _, i = facts
    plain = sorted(
        (r.deployment_id, r.i_issue_number)
        for r in correlate.window_pairs(d, i, how="left", bucket_hours=bucket_hours).collect()
    )
    assert plain == [("D1", 10), ("D2", None), ("D3", 10), ("D3", 11), ("D4", None), ("D5", None), ("D6", None)]


@pytest.mark.parametrize("bucket_hours", [24, 5, 1, 0.1])
def test_flag_independent_of_bucket_width(facts, bucket_hours):
    d, _, i = facts
    flags = {r.deployment_id: r.has_incident for r in correlate.flag_deployments(d, i, bucket_hours=bucket_hours).collect()}
    assert flags == {"D1": 1, "D2": 0, "D3": 1, "D4": 0, "D5": 0, "D6": 0}


def test_first_deployment_only(facts):
    d, p, _ = facts
    rows = correlate.lead_time_pairs(p, d, first_only=True).select("pr_number", "deployment_id", "lead_time_minutes").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "D2", 1380), (2, "D3", 60)]


def test_summary_failed_set_is_a_parameter(facts):
    d, _, _ = facts
    rows = {(r.dimension, r.value): r["count"] for r in summaries.deployment_summary(d, failed=summaries.FAILED_STATUSES).collect()}
    assert rows[("failed", None)] == 1


def test_weekly_grain(facts):
    from cadence.operators import reports

    d, _, i = facts
    assert [tuple(r) for r in reports.deployment_trend(d, grain="week").collect()] == [(dt.date(2024, 3, 4), 6)]
    assert [r.date for r in reports.deployment_trend(d).orderBy("date").collect()] == [
        dt.date(2024, 3, 8), dt.date(2024, 3, 9), dt.date(2024, 3, 10)
    ]
    daily = {r.date: r.deployments_with_incidents for r in reports.cfr_trend(d, i, grain="day").collect()}
    assert daily == {dt.date(2024, 3, 8): 1, dt.date(2024, 3, 9): 1, dt.date(2024, 3, 10): 0}
