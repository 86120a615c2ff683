"""Status runs and stale stored records on made-up landed pages."""

import datetime as dt
import json

import compare
from cadence.operators import history
from cadence.sources.schemas import TABLE_SCHEMAS


def at(hour):
    return dt.datetime(2026, 11, 30, hour, tzinfo=dt.timezone.utc)


def page(collection, *nodes):
    """A landed page, made up for the test, of the repository acme/shop."""
    repo = {"name": "shop", "owner": {"login": "acme"}, collection: {"nodes": list(nodes)}}
    return json.dumps({"data": {"organization": {"repositories": {"nodes": [repo]}}}})


def test_runs_of_equal_status(spark):
    def deployed(state):
        return {"id": "D1", "latestStatus": state and {"state": state, "createdAt": "2026-11-30T00:00:00Z"}}

    landed = [
        (1, at(1), page("deployments", deployed(None), {"id": None})),
        (2, at(2), page("deployments", deployed("SUCCESS"))),
        (2, at(2), page("deployments", deployed("SUCCESS"))),
        (3, at(3), page("deployments", deployed("SUCCESS"))),
        (4, at(4), page("deployments", deployed(None))),
        (5, at(5), page("deployments", deployed("FAILURE"))[:-1]),
    ]
    issues = [(9, at(6), page("issues", {"number": 7, "state": "OPEN"}))]
    got = history.status_history(
        spark.createDataFrame(landed, TABLE_SCHEMAS["deployment_pages"]), spark.createDataFrame(issues, TABLE_SCHEMAS["issue_pages"])
    )
    want = [
        ("deployment", "acme/shop", "D1", 1, "pending", at(1), at(2), 1),
        ("deployment", "acme/shop", "D1", 2, "SUCCESS", at(2), at(4), 2),
        ("deployment", "acme/shop", "D1", 3, "pending", at(4), None, 1),
        ("issue", "acme/shop", "7", 1, "open", at(6), None, 1),
    ]
    assert compare.spark_rows(got) == sorted((tuple(map(compare.norm, row)) for row in want), key=compare._key)


def test_missing_and_outdated_records(spark):
    stored = spark.createDataFrame(
        [(1, "acme/shop", "open", at(1)), (2, "acme/shop", "Closed ", at(1)), (3, "acme/shop", "open", at(9)), (5, "acme/shop", None, None)],
        "issue_number int, repository string, state string, collected_at timestamp",
    )
    landed = spark.createDataFrame(
        [(n, "acme/shop", state, at(hour), hour, 0, 0)
         for n, state, hour in [(1, "open", 2), (1, "closed", 3), (2, "closed", 3), (3, "closed", 3), (4, "open", 3), (5, "open", 4), (None, "open", 4)]],
        "issue_number int, repository string, state string, collected_at timestamp, page_id long, repo_pos int, node_pos int",
    )
    got = history.stale_records(stored, landed, "incident", ["repository", "issue_number"], "state")
    want = [
        ("incident", "acme/shop", "1", "outdated", "open", "closed", at(3)),
        ("incident", "acme/shop", "4", "missing", None, "open", at(3)),
        ("incident", "acme/shop", "5", "outdated", None, "open", at(4)),
    ]
    assert compare.spark_rows(got) == sorted((tuple(map(compare.norm, row)) for row in want), key=compare._key)
