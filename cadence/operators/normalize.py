"""Landed page nodes to rows of the stored tables' shape, with the collectors' defaults.

Each function keeps ``page_id`` and, with ``with_order=True``, the node's
position inside its page (``repo_pos``, ``node_pos``), which together with
``collected_at`` orders repeated observations of one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.functions.forms import PRODUCT_HEADING, form_field
from cadence.sources.pages import MAX_LABELS, page_nodes

ORDER_COLUMNS = ("repo_pos", "node_pos")


def _ts(c):
    return c.try_cast("timestamp")


def _finish(df: DataFrame, cols: list, with_order: bool) -> DataFrame:
    extra = ["page_id"] + (list(ORDER_COLUMNS) if with_order else [])
    return df.select(*cols, *extra)


def normalize_deployments(pages: DataFrame, with_order: bool = False) -> DataFrame:
    """Deployment nodes as stored rows: no creator -> ``unknown``; no status -> ``pending``."""
    n = F.col("node")
    status = n["latestStatus"]
    cols = [
        n["id"].alias("deployment_id"),
        F.col("repository"),
        n["environment"].alias("environment"),
        n["commit"]["oid"].alias("commit_sha"),
        _ts(n["createdAt"]).alias("created_at"),
        F.when(n["creator"].isNull(), F.lit("unknown")).otherwise(n["creator"]["login"]).alias("creator"),
        F.when(status.isNull(), F.lit("pending")).otherwise(status["state"]).alias("status"),
        F.when(status.isNull(), F.lit(None).cast("timestamp")).otherwise(_ts(status["createdAt"])).alias("status_updated_at"),
        F.col("collected_at"),
    ]
    return _finish(page_nodes(pages, "deployments"), cols, with_order)


def normalize_pull_requests(pages: DataFrame, with_order: bool = False) -> DataFrame:
    """PR nodes as stored rows: no author -> ``unknown``; first listed commit's authored date."""
    n = F.col("node")
    cols = [
        n["number"].alias("pr_number"),
        F.col("repository"),
        n["title"].alias("title"),
        F.when(n["author"].isNull(), F.lit("unknown")).otherwise(n["author"]["login"]).alias("author"),
        _ts(n["createdAt"]).alias("created_at"),
        _ts(n["mergedAt"]).alias("merged_at"),
        n["mergeCommit"]["oid"].alias("merge_commit_sha"),
        n["baseRefName"].alias("base_branch"),
        _ts(F.try_element_at(n["commits"]["nodes"], F.lit(1))["commit"]["authoredDate"]).alias("first_commit_date"),
        F.col("collected_at"),
    ]
    return _finish(page_nodes(pages, "pull_requests"), cols, with_order)


def normalize_incidents(pages: DataFrame, with_order: bool = False, heading: str | None = None) -> DataFrame:
    """Issue nodes as stored rows: lower-cased state, up to 20 labels, no author -> ``unknown``.

    With ``heading`` the form field under it is added as ``product``.
    """
    n = F.col("node")
    labels = F.coalesce(
        F.transform(F.slice(n["labels"]["nodes"], 1, MAX_LABELS), lambda x: x["name"]),
        F.array().cast("array<string>"),
    )
    cols = [
        n["number"].alias("issue_number"),
        F.col("repository"),
        n["title"].alias("title"),
        _ts(n["createdAt"]).alias("created_at"),
        _ts(n["closedAt"]).alias("closed_at"),
        F.lower(n["state"]).alias("state"),
        labels.alias("labels"),
    ]
    if heading is not None:
        cols.append(form_field(n["bodyText"], heading).alias("product"))
    cols += [
        F.when(n["author"].isNull(), F.lit("unknown")).otherwise(n["author"]["login"]).alias("creator"),
        n["url"].alias("url"),
        F.col("collected_at"),
    ]
    return _finish(page_nodes(pages, "issues"), cols, with_order)


def incident_rows(pages: DataFrame, with_order: bool = False) -> DataFrame:
    """Normalized incidents including the product read from the issue form."""
    return normalize_incidents(pages, with_order, heading=PRODUCT_HEADING)
