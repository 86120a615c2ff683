"""Merges are idempotent and independent of how a batch is split."""

import pytest

import compare
from cadence.operators import filters, merge, normalize
from cadence.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return compare.data_root("odd")


def _obs(spark, root, kind):
    if kind == "deployments":
        return normalize.normalize_deployments(read_table(spark, root, "deployment_pages"), with_order=True)
    if kind == "pull_requests":
        return filters.filter_merged_prs(normalize.normalize_pull_requests(read_table(spark, root, "pull_request_pages"), with_order=True))
    return filters.filter_incident_labels(normalize.incident_rows(read_table(spark, root, "issue_pages"), with_order=True))


MERGES = {
    "deployments": lambda s, o: merge.merge_deployments(s, o, update_status=True),
    "pull_requests": merge.merge_pull_requests,
    "incidents": merge.merge_incidents,
}


@pytest.mark.parametrize("kind", ["deployments", "pull_requests", "incidents"])
def test_replay_changes_nothing(spark, root, kind):
    stored = read_table(spark, root, kind)
    obs = _obs(spark, root, kind)
    once = MERGES[kind](stored, obs)
    twice = MERGES[kind](once, obs)
    assert compare.spark_rows(twice) == compare.spark_rows(once)


@pytest.mark.parametrize("kind", ["pull_requests", "incidents"])
def test_split_batches_equal_one_batch(spark, root, kind):
    stored = read_table(spark, root, kind)
    obs = _obs(spark, root, kind)
    cut = obs.approxQuantile("page_id", [0.5], 0.0)[0]
    early, late = obs.where(obs.page_id <= cut), obs.where(obs.page_id > cut)
    whole = MERGES[kind](stored, obs)
    stepwise = MERGES[kind](MERGES[kind](stored, early), late)
    assert compare.spark_rows(stepwise) == compare.spark_rows(whole)


def test_empty_batch_returns_stored(spark, root):
    stored = read_table(spark, root, "pull_requests")
    empty = _obs(spark, root, "pull_requests").limit(0)
    assert compare.spark_rows(merge.merge_pull_requests(stored, empty)) == compare.spark_rows(stored)
