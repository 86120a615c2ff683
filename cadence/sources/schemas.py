"""Explicit schemas: the five stored tables and the landed GraphQL pages.

JSON is never inferred. Page leaves are read as strings and typed afterwards,
so one malformed value nulls that value only, not the whole page.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPLOYMENTS = _struct(
    ("deployment_id", S),
    ("repository", S),
    ("environment", S),
    ("commit_sha", S),
    ("created_at", TS),
    ("creator", S),
    ("status", S),
    ("status_updated_at", TS),
    ("collected_at", TS),
)

PULL_REQUESTS = _struct(
    ("pr_number", T.IntegerType()),
    ("repository", S),
    ("title", S),
    ("author", S),
    ("created_at", TS),
    ("merged_at", TS),
    ("merge_commit_sha", S),
    ("base_branch", S),
    ("first_commit_date", TS),
    ("collected_at", TS),
)

INCIDENTS = _struct(
    ("issue_number", T.IntegerType()),
    ("repository", S),
    ("title", S),
    ("created_at", TS),
    ("closed_at", TS),
    ("state", S),
    ("labels", T.ArrayType(S)),
    ("product", S),
    ("creator", S),
    ("url", S),
    ("collected_at", TS),
)

REPOSITORIES = _struct(
    ("name", S),
    ("team", S),
    ("product", S),
    ("is_active", T.BooleanType()),
    ("created_at", TS),
    ("updated_at", TS),
)

DEPLOYMENT_METRICS_DAILY = _struct(
    ("date", T.DateType()),
    ("repository", S),
    ("environment", S),
    ("total_deployments", T.LongType()),
    ("successful_deployments", T.LongType()),
    ("failed_deployments", T.LongType()),
    ("calculated_at", TS),
)

PAGES = _struct(("page_id", T.LongType()), ("collected_at", TS), ("payload", S))

TEAM_RESPONSES = _struct(
    ("response_id", T.LongType()),
    ("repository", S),
    ("status_code", T.IntegerType()),
    ("body", S),
    ("collected_at", TS),
)

TABLE_SCHEMAS = {
    "deployments": DEPLOYMENTS,
    "pull_requests": PULL_REQUESTS,
    "incidents": INCIDENTS,
    "repositories": REPOSITORIES,
    "registry_snapshot": REPOSITORIES,
    "deployment_metrics_daily": DEPLOYMENT_METRICS_DAILY,
    "deployment_pages": PAGES,
    "pull_request_pages": PAGES,
    "issue_pages": PAGES,
    "team_responses": TEAM_RESPONSES,
}

# Natural keys of the stored tables.
TABLE_KEYS = {
    "deployments": ["deployment_id"],
    "pull_requests": ["repository", "pr_number"],
    "incidents": ["repository", "issue_number"],
    "repositories": ["name"],
    "deployment_metrics_daily": ["date", "repository", "environment"],
}

# --- GraphQL page nodes -----------------------------------------------------

LOGIN = _struct(("login", S))

DEPLOYMENT_NODE = _struct(
    ("id", S),
    ("createdAt", S),
    ("environment", S),
    ("commit", _struct(("oid", S), ("author", _struct(("user", LOGIN))))),
    ("creator", LOGIN),
    ("latestStatus", _struct(("state", S), ("createdAt", S))),
)

PULL_REQUEST_NODE = _struct(
    ("number", T.IntegerType()),
    ("title", S),
    ("createdAt", S),
    ("mergedAt", S),
    ("baseRefName", S),
    ("mergeCommit", _struct(("oid", S))),
    ("author", LOGIN),
    ("commits", _struct(("nodes", T.ArrayType(_struct(("commit", _struct(("authoredDate", S)))))))),
)

ISSUE_NODE = _struct(
    ("number", T.IntegerType()),
    ("title", S),
    ("bodyText", S),
    ("createdAt", S),
    ("closedAt", S),
    ("state", S),
    ("labels", _struct(("nodes", T.ArrayType(_struct(("name", S)))))),
    ("author", LOGIN),
    ("url", S),
)

#: GraphQL collection name and node schema per page kind.
COLLECTIONS = {
    "deployments": ("deployments", DEPLOYMENT_NODE),
    "pull_requests": ("pullRequests", PULL_REQUEST_NODE),
    "issues": ("issues", ISSUE_NODE),
}


def envelope(collection: str, node: T.StructType) -> T.StructType:
    """The page envelope: errors plus organization -> repositories -> collection -> nodes."""
    repository = _struct(
        ("name", S),
        ("owner", LOGIN),
        (collection, _struct(("nodes", T.ArrayType(node)))),
    )
    return _struct(
        ("errors", T.ArrayType(_struct(("message", S), ("type", S)))),
        (
            "data",
            _struct(
                (
                    "organization",
                    _struct(
                        (
                            "repositories",
                            _struct(
                                ("pageInfo", _struct(("hasNextPage", T.BooleanType()), ("endCursor", S))),
                                ("nodes", T.ArrayType(repository)),
                            ),
                        )
                    ),
                )
            ),
        ),
    )


TEAM = _struct(("name", S), ("slug", S), ("permission", S), ("privacy", S))
TEAM_ARRAY = T.ArrayType(TEAM)
