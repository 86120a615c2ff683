"""Constraint checks on normalized collector rows.

The stored tables declare NOT NULL columns and text length limits. Rows that
break them are reported, one row per rule broken, instead of failing the
whole batch. All checks for a row are evaluated in one projection and
exploded, so the check is a single narrow pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rules per table: (column, maximum length or None, NOT NULL).
DEPLOYMENT_RULES = [
    ("deployment_id", 255, True),
    ("repository", 255, True),
    ("environment", 50, True),
    ("commit_sha", 40, True),
    ("created_at", None, True),
    ("creator", 255, False),
    ("status", 50, False),
]
PULL_REQUEST_RULES = [
    ("pr_number", None, True),
    ("repository", None, True),
    ("title", 500, False),
    ("author", 255, False),
    ("created_at", None, True),
    ("merged_at", None, True),
    ("merge_commit_sha", 40, True),
    ("base_branch", 255, True),
]
INCIDENT_RULES = [
    ("issue_number", None, True),
    ("repository", None, True),
    ("title", 500, False),
    ("created_at", None, True),
    ("state", 50, True),
    ("product", 255, False),
    ("creator", 255, False),
    ("url", 500, False),
]


def _violations(rows: DataFrame, kind: str, key, rules) -> DataFrame:
    checks = []
    for column, max_len, not_null in rules:
        if not_null:
            checks.append(F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("column"), F.lit("not_null").alias("rule"))))
        if max_len is not None:
            checks.append(
                F.when(F.length(column) > max_len, F.struct(F.lit(column).alias("column"), F.lit("too_long").alias("rule")))
            )
    broken = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return rows.select(
        F.lit(kind).alias("kind"), "page_id", key.alias("record_key"), F.explode(broken).alias("v")
    ).select("kind", "page_id", "record_key", "v.column", "v.rule")


def constraint_violations(
    deployments: DataFrame | None = None,
    pull_requests: DataFrame | None = None,
    incidents: DataFrame | None = None,
    base_branch: str = "main",
) -> DataFrame:
    """Rows breaking NOT NULL or length rules: (kind, page_id, record_key, column, rule), distinct.

    Inputs are normalized collector rows with ``page_id``. Pull requests are
    checked only when merged into exactly ``base_branch``.
    """
    parts = []
    if deployments is not None:
        parts.append(_violations(deployments, "deployments", F.col("deployment_id"), DEPLOYMENT_RULES))
    if pull_requests is not None:
        prs = pull_requests.where(F.col("base_branch") == base_branch)
        key = F.concat(F.col("repository"), F.lit("#"), F.col("pr_number").cast("string"))
        parts.append(_violations(prs, "pull_requests", key, PULL_REQUEST_RULES))
    if incidents is not None:
        key = F.concat(F.col("repository"), F.lit("#"), F.col("issue_number").cast("string"))
        parts.append(_violations(incidents, "incidents", key, INCIDENT_RULES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
