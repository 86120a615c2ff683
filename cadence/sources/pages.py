"""Scans of landed GraphQL pages.

Each landed page is one row ``(page_id, collected_at, payload)`` holding the
raw JSON response. A page *fails* when its payload is not valid JSON or its
top-level object has an ``errors`` member; failed pages are quarantined and
contribute no rows. Parsing is a per-row JVM expression (``from_json`` with an
explicit schema), so the scan is a narrow, fully parallel stage; the two
``posexplode`` steps keep the order of repositories and nodes inside a page,
which defines "node order" for tie-breaking between observations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions.jsontext import is_json
from cadence.sources.schemas import COLLECTIONS, envelope


class PageError(RuntimeError):
    """Raised in strict mode when landed pages failed to parse or carry API errors."""


def _ts(c: Column) -> Column:
    """ISO-8601 text to a UTC timestamp; NULL when absent or unparsable."""
    return c.try_cast("timestamp")


def parse_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Add ``failure`` and ``doc``, the parsed payload.

    ``failure`` is NULL for a usable page, else ``'unparsable'`` or ``'errors'``.
    """
    collection, node = COLLECTIONS[kind]
    return (
        pages.withColumn(
            "failure",
            F.when(~is_json("payload"), F.lit("unparsable"))
            .when(F.array_contains(F.json_object_keys("payload"), "errors"), F.lit("errors"))
            .otherwise(F.lit(None).cast("string")),
        )
        .withColumn(
            "doc",
            F.when(F.col("failure").isNull(), F.from_json("payload", envelope(collection, node))),
        )
    )


def page_nodes(pages: DataFrame, kind: str) -> DataFrame:
    """One row per node of every usable page row: page provenance, repository and the node.

    Columns: ``page_id, collected_at, repo_pos, node_pos, repository, node``.
    Exact repeats of a page row give repeated nodes; callers decide whether to dedup.
    """
    collection, _ = COLLECTIONS[kind]
    parsed = parse_pages(pages, kind).where(F.col("failure").isNull())
    repos = parsed.select(
        "page_id",
        "collected_at",
        F.posexplode(F.col("doc.data.organization.repositories.nodes")).alias("repo_pos", "repo"),
    )
    return repos.select(
        "page_id",
        "collected_at",
        "repo_pos",
        F.concat(F.col("repo.owner.login"), F.lit("/"), F.col("repo.name")).alias("repository"),
        F.posexplode(F.col(f"repo.{collection}.nodes")).alias("node_pos", "node"),
    )


def scan_deployment_pages(pages: DataFrame) -> DataFrame:
    """One row per deployment node, with repository and page provenance; nothing defaulted."""
    n = F.col("node")
    return page_nodes(pages, "deployments").select(
        "page_id",
        "collected_at",
        "repository",
        n["id"].alias("deployment_id"),
        _ts(n["createdAt"]).alias("created_at"),
        n["environment"].alias("environment"),
        n["commit"]["oid"].alias("commit_sha"),
        n["commit"]["author"]["user"]["login"].alias("commit_author"),
        n["creator"]["login"].alias("creator"),
        n["latestStatus"]["state"].alias("status"),
        _ts(n["latestStatus"]["createdAt"]).alias("status_updated_at"),
    )


def scan_pull_request_pages(pages: DataFrame) -> DataFrame:
    """One row per pull-request node with its first listed commit's authored date."""
    n = F.col("node")
    return page_nodes(pages, "pull_requests").select(
        "page_id",
        "collected_at",
        "repository",
        n["number"].alias("pr_number"),
        n["title"].alias("title"),
        _ts(n["createdAt"]).alias("created_at"),
        _ts(n["mergedAt"]).alias("merged_at"),
        n["baseRefName"].alias("base_branch"),
        n["mergeCommit"]["oid"].alias("merge_commit_sha"),
        n["author"]["login"].alias("author"),
        _ts(F.try_element_at(n["commits"]["nodes"], F.lit(1))["commit"]["authoredDate"]).alias(
            "first_commit_authored_at"
        ),
    )


MAX_LABELS = 20


def scan_issue_pages(pages: DataFrame) -> DataFrame:
    """One row per issue node with body text and up to 20 label names in page order."""
    n = F.col("node")
    label_nodes = n["labels"]["nodes"]
    labels = F.when(
        n["labels"].isNotNull(),
        F.coalesce(
            F.transform(F.slice(label_nodes, 1, MAX_LABELS), lambda x: x["name"]),
            F.array().cast("array<string>"),
        ),
    )
    return page_nodes(pages, "issues").select(
        "page_id",
        "collected_at",
        "repository",
        n["number"].alias("issue_number"),
        n["title"].alias("title"),
        n["bodyText"].alias("body"),
        _ts(n["createdAt"]).alias("created_at"),
        _ts(n["closedAt"]).alias("closed_at"),
        n["state"].alias("state"),
        labels.alias("labels"),
        n["author"]["login"].alias("author"),
        n["url"].alias("url"),
    )


def failed_pages(pages_by_kind: dict[str, DataFrame], strict: bool = False) -> DataFrame:
    """Pages to quarantine: unparsable payloads and API error responses.

    ``pages_by_kind`` maps a kind (``deployments``, ``pull_requests``, ``issues``)
    to its landed page table. One row per distinct (kind, page_id). With
    ``strict`` the call raises :class:`PageError` when any page failed (this
    runs a small job that stops at the first failed page).
    """
    parts = []
    for kind, pages in pages_by_kind.items():
        parsed = parse_pages(pages, kind).where(F.col("failure").isNotNull())
        errors = F.from_json("payload", "struct<errors: array<struct<message: string>>>")
        parts.append(
            parsed.select(
                F.lit(kind).alias("kind"),
                "page_id",
                "collected_at",
                F.col("failure").alias("reason"),
                F.when(
                    F.col("failure") == "errors",
                    F.try_element_at(errors["errors"], F.lit(1))["message"],
                ).alias("error_message"),
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    result = result.dropDuplicates(["kind", "page_id"])
    if strict and not result.isEmpty():
        raise PageError("landed pages failed to parse or carry API errors; see failed_pages()")
    return result
