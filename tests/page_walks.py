"""Plain-Python statements of the page-based jobs, for brute-force comparison.

They walk every landed page row with the json module, one record at a time,
and apply the collector rules literally. Slow, obvious and independent of
the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 12, 1, tzinfo=UTC)
COLLECTIONS = {"deployments": "deployments", "pull_requests": "pullRequests", "issues": "issues"}
PAGE_TABLES = {"deployments": "deployment_pages", "pull_requests": "pull_request_pages", "issues": "issue_pages"}


def rows(root, table):
    return pq.read_table(os.path.join(root, f"{table}.parquet")).to_pylist()


def aware(v):
    if v is None:
        return None
    return v if v.tzinfo else v.replace(tzinfo=UTC)


def parse_ts(s):
    if s is None:
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(UTC)
    except (ValueError, AttributeError):
        return None


def page_status(payload):
    try:
        doc = json.loads(payload)
    except (ValueError, TypeError):
        return "unparsable", None
    if not isinstance(doc, dict):
        return "unparsable", None
    if "errors" in doc:
        return "errors", doc
    return None, doc


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def nodes(root, kind):
    """Yield (page row, repo_pos, repository, node_pos, node) for usable pages, repeats kept."""
    coll = COLLECTIONS[kind]
    for row in rows(root, PAGE_TABLES[kind]):
        failure, doc = page_status(row["payload"])
        if failure:
            continue
        repos = get(doc, "data", "organization", "repositories", "nodes") or []
        for rp, repo in enumerate(repos):
            name = f"{get(repo, 'owner', 'login')}/{repo.get('name')}" if get(repo, "owner", "login") is not None and repo.get("name") is not None else None
            for np_, node in enumerate(get(repo, coll, "nodes") or []):
                yield row, rp, name, np_, node


def order(row, rp, np_):
    return (aware(row["collected_at"]), row["page_id"], rp, np_)


def failed(root):
    out = {}
    for kind, table in PAGE_TABLES.items():
        for row in rows(root, table):
            failure, doc = page_status(row["payload"])
            if failure:
                msg = None
                if failure == "errors":
                    errs = doc.get("errors")
                    if isinstance(errs, list) and errs and isinstance(errs[0], dict):
                        msg = errs[0].get("message")
                out[(kind, row["page_id"])] = (kind, row["page_id"], aware(row["collected_at"]), failure, msg)
    return list(out.values())


# --- normalization ------------------------------------------------------------


def deployment_obs(root):
    for row, rp, repo, np_, n in nodes(root, "deployments"):
        status = n.get("latestStatus")
        yield {
            "deployment_id": n.get("id"),
            "repository": repo,
            "environment": n.get("environment"),
            "commit_sha": get(n, "commit", "oid"),
            "created_at": parse_ts(n.get("createdAt")),
            "creator": get(n, "creator", "login") if n.get("creator") is not None else "unknown",
            "status": status.get("state") if status is not None else "pending",
            "status_updated_at": parse_ts(status.get("createdAt")) if status is not None else None,
            "collected_at": aware(row["collected_at"]),
            "page_id": row["page_id"],
            "_order": order(row, rp, np_),
            "_has_commit": n.get("commit") is not None,
        }


def pr_obs(root):
    for row, rp, repo, np_, n in nodes(root, "pull_requests"):
        commits = get(n, "commits", "nodes") or []
        yield {
            "pr_number": n.get("number"),
            "repository": repo,
            "title": n.get("title"),
            "author": get(n, "author", "login") if n.get("author") is not None else "unknown",
            "created_at": parse_ts(n.get("createdAt")),
            "merged_at": parse_ts(n.get("mergedAt")),
            "merge_commit_sha": get(n, "mergeCommit", "oid"),
            "base_branch": n.get("baseRefName"),
            "first_commit_date": parse_ts(get(commits[0], "commit", "authoredDate")) if commits else None,
            "collected_at": aware(row["collected_at"]),
            "page_id": row["page_id"],
            "_order": order(row, rp, np_),
        }


PRODUCT = re.compile(r"### Product Affected\s*\n\s*(\S.*)")


def product_of(body):
    if not body:
        return None
    m = PRODUCT.search(body)
    if not m:
        return None
    return m.group(1).strip() or None


def labelled(labels):
    if not labels:
        return False
    low = [x.lower() for x in labels[:20] if x is not None]
    return any(x in ("incident", "production-incident") for x in low) and any(
        x in ("production", "environment:production", "env:production") for x in low
    )


def incident_obs(root):
    for row, rp, repo, np_, n in nodes(root, "issues"):
        label_nodes = get(n, "labels", "nodes")
        labels = [get(x, "name") for x in (label_nodes or [])][:20]
        yield {
            "issue_number": n.get("number"),
            "repository": repo,
            "title": n.get("title"),
            "created_at": parse_ts(n.get("createdAt")),
            "closed_at": parse_ts(n.get("closedAt")),
            "state": n.get("state").lower() if n.get("state") is not None else None,
            "labels": labels,
            "product": product_of(n.get("bodyText")),
            "creator": get(n, "author", "login") if n.get("author") is not None else "unknown",
            "url": n.get("url"),
            "collected_at": aware(row["collected_at"]),
            "page_id": row["page_id"],
            "_order": order(row, rp, np_),
            "_body": n.get("bodyText"),
        }


# --- merges -------------------------------------------------------------------

DEPLOYMENT_COLUMNS = ["deployment_id", "repository", "environment", "commit_sha", "created_at", "creator", "status", "status_updated_at", "collected_at"]
PR_COLUMNS = ["pr_number", "repository", "title", "author", "created_at", "merged_at", "merge_commit_sha", "base_branch", "first_commit_date", "collected_at"]
INCIDENT_COLUMNS = ["issue_number", "repository", "title", "created_at", "closed_at", "state", "labels", "product", "creator", "url", "collected_at"]


def stored(root, table, columns):
    out = []
    for r in rows(root, table):
        out.append({c: aware(r[c]) if isinstance(r[c], dt.datetime) else r[c] for c in columns})
    return out


def insert_only(stored_rows, obs):
    table = {r["deployment_id"]: r for r in stored_rows}
    first = {}
    for o in sorted(obs, key=lambda o: o["_order"]):
        first.setdefault(o["deployment_id"], o)
    for k, o in first.items():
        if k not in table:
            table[k] = {c: o[c] for c in DEPLOYMENT_COLUMNS}
    return list(table.values())


def fold_status(s):
    return s.rstrip(" ").lower() if s is not None else None


def status_merge(stored_rows, obs):
    table = {r["deployment_id"]: dict(r) for r in stored_rows}
    by_id = {}
    for o in sorted(obs, key=lambda o: o["_order"]):
        by_id.setdefault(o["deployment_id"], []).append(o)
    for k, os_ in by_id.items():
        timed = [o for o in os_ if o["status_updated_at"] is not None]
        best = max(timed, key=lambda o: (o["status_updated_at"], o["_order"])) if timed else None
        if k not in table:
            row = {c: os_[0][c] for c in DEPLOYMENT_COLUMNS}
            if best is not None:
                row["status"], row["status_updated_at"] = best["status"], best["status_updated_at"]
            table[k] = row
        else:
            row = table[k]
            if best is None:
                continue
            if row["status_updated_at"] is not None and best["status_updated_at"] < row["status_updated_at"]:
                continue
            if fold_status(row["status"]) == "success" and fold_status(best["status"]) == "inactive":
                continue
            row["status"], row["status_updated_at"] = best["status"], best["status_updated_at"]
    return list(table.values())


def upsert(stored_rows, obs, keys, columns):
    table = {tuple(r[k] for k in keys): dict(r) for r in stored_rows}
    ordered = sorted(obs, key=lambda o: o["_order"])
    firsts, lasts = {}, {}
    for o in ordered:
        key = tuple(o[k] for k in keys)
        firsts.setdefault(key, o)
        lasts[key] = o
    for key, o in lasts.items():
        created = table[key]["created_at"] if key in table else firsts[key]["created_at"]
        row = {c: o[c] for c in columns}
        row["created_at"] = created
        table[key] = row
    return list(table.values())


def merged_prs(obs, base="main"):
    return [o for o in obs if o["base_branch"] == base and o["merged_at"] is not None and o["merge_commit_sha"]]


def teams(root):
    latest = {}
    for r in rows(root, "team_responses"):
        if r["status_code"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(body, list):
            continue
        key = (aware(r["collected_at"]), r["response_id"])
        if r["repository"] not in latest or key > latest[r["repository"]][0]:
            latest[r["repository"]] = (key, body)
    out = {}
    for repo, (_, body) in latest.items():
        names = [x.get("name") for x in body if isinstance(x, dict) and x.get("name") is not None]
        out[repo] = ", ".join(names) if body else None
    return out


def merge_repositories(stored_rows, names, team_of, as_of):
    table = {r["name"]: dict(r) for r in stored_rows}
    for name in set(n for n in names if n is not None):
        team = team_of.get(name) if name.count("/") == 1 else None
        if name not in table:
            table[name] = {"name": name, "team": team, "product": None, "is_active": True, "created_at": as_of, "updated_at": as_of}
        elif table[name]["team"] is None and team is not None:
            table[name]["team"] = team
            table[name]["updated_at"] = as_of
    return list(table.values())
