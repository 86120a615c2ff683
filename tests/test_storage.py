"""Stored tables kept by collector runs, exports and report refreshes."""

import datetime as dt
import glob
import os

import pytest

import compare
from cadence.plans import jobs, publish
from cadence.sources.schemas import TABLE_SCHEMAS
from cadence.sources.store import TableStore
from cadence.sources.tables import read_table


def cols(name):
    return [f.name for f in TABLE_SCHEMAS[name].fields]


COLLECTORS = {"deployments": jobs.collect_deployments, "pull_requests": jobs.collect_pull_requests, "incidents": jobs.collect_incidents}


def kept_tables(spark, root, folder):
    return TableStore(spark, folder, lambda name: read_table(spark, root, name))


def test_refresh_with_shared_intermediates_matches_each_dataset(spark, tmp_path):
    root = compare.data_root("odd")
    tables = {n: read_table(spark, root, n) for n in ("deployments", "pull_requests", "incidents", "repositories")}
    shared = publish.shared_intermediates(tables, str(tmp_path / "shared"))
    with_shared = publish.report_datasets(tables, jobs.DEFAULT_PERIOD, shared)
    alone = publish.report_datasets(tables, jobs.DEFAULT_PERIOD)
    for name in with_shared:
        assert compare.spark_rows(with_shared[name]) == compare.spark_rows(alone[name]), name
