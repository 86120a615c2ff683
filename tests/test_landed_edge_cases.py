"""Landed pages and collector runs in unusual states. All payloads here are made up for the tests."""

import datetime as dt
import json
import logging

import pytest

import compare
from cadence.functions.jsontext import is_json
from cadence.plans import jobs
from cadence.sources.pages import failed_pages
from cadence.sources.schemas import PAGES

UTC = dt.timezone.utc


def deployment_page(page_id, landed, *nodes):
    """A page with one repository; each node is (id, creation time)."""
    made = [
        {"id": key, "createdAt": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "environment": "production", "commit": {"oid": "a" * 40}}
        for key, at in nodes
    ]
    repository = {"name": "app", "owner": {"login": "org"}, "deployments": {"nodes": made}}
    return page_id, landed, json.dumps({"data": {"organization": {"repositories": {"nodes": [repository]}}}})


def test_only_one_whole_json_value_is_valid(spark):
    good = ['{"a": 1}', "[]", "null", '"x"', " [1, 2] "]
    bad = ['{"a": 1} tail', '{"a": 1}{"b": 2}', "{'a': 1}", "", "{", "[1, 2", None, "1, 2"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_json("t")).collect()] == [True] * len(good) + [False] * len(bad)


def test_valid_pages_without_an_object_do_not_fail(spark):
    at = dt.datetime(2026, 1, 1, tzinfo=UTC)
    pages = spark.createDataFrame([(1, at, "[]"), (2, at, "null"), (3, at, "{} x"), (4, at, '{"errors": []}')], PAGES)
    found = {(r.page_id, r.reason) for r in failed_pages({"deployments": pages}).collect()}
    assert found == {(3, "unparsable"), (4, "errors")}


@pytest.mark.parametrize("name", ["deployments", "pull_requests", "incidents"])
def test_a_second_collector_run_changes_nothing(spark, tmp_path, caplog, name):
    collect, root = getattr(jobs, f"collect_{name}"), compare.data_root("sf0.001")
    with caplog.at_level(logging.INFO, logger="cadence"):
        first = compare.spark_rows(collect(spark, root, destination=str(tmp_path)))
        again = compare.spark_rows(collect(spark, root, destination=str(tmp_path)))
    assert first == again
    said = [r.getMessage() for r in caplog.records if r.getMessage().startswith(f"{name}: ")]
    assert len(said) == 2


def test_time_bounds_reach_both_scans(spark):
    for job in (jobs.daily_cfr, jobs.recent_incident_correlation):
        plan = job(spark, compare.data_root("sf0.001"))._jdf.queryExecution().toString()
        pushed = [line for line in plan.split("\n") if "PushedFilters" in line]
        assert pushed and all("GreaterThanOrEqual(created_at" in line for line in pushed)
