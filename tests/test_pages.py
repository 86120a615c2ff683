"""Page-based jobs compared with plain-Python walks of the same landed pages."""

import datetime as dt

import pytest

import compare
import page_walks as ref
from cadence.plans import jobs

SCALES = ["sf0.001", "odd"]


def rows_of(df, cols):
    return compare.spark_rows(df.select(*cols))


def ref_rows(records, cols):
    return sorted((tuple(compare.norm(r[c]) for c in cols) for r in records), key=compare._key)


@pytest.fixture(scope="module", params=SCALES)
def root(request):
    return compare.data_root(request.param)


def check(df, records, cols):
    got, want = rows_of(df, cols), ref_rows(records, cols)
    assert got == want, compare.diff(got, want)


def test_failed_pages(spark, root):
    cols = ["kind", "page_id", "collected_at", "reason", "error_message"]
    want = [dict(zip(cols, r)) for r in ref.failed(root)]
    check(jobs.failed_pages(spark, root), want, cols)


def test_failed_pages_strict_raises(spark, root):
    from cadence.sources.pages import PageError

    if ref.failed(root):
        with pytest.raises(PageError):
            jobs.failed_pages(spark, root, strict=True)


def test_normalize_deployments(spark, root):
    cols = ref.DEPLOYMENT_COLUMNS + ["page_id"]
    check(jobs.normalize_deployments(spark, root), list(ref.deployment_obs(root)), cols)


def test_scan_deployment_pages_keeps_raw_values(spark, root):
    cols = ["page_id", "repository", "deployment_id", "created_at", "environment", "commit_sha", "commit_author", "creator", "status", "status_updated_at"]
    want = [
        {
            "page_id": row["page_id"],
            "repository": repo,
            "deployment_id": n.get("id"),
            "created_at": ref.parse_ts(n.get("createdAt")),
            "environment": n.get("environment"),
            "commit_sha": ref.get(n, "commit", "oid"),
            "commit_author": ref.get(n, "commit", "author", "user", "login"),
            "creator": ref.get(n, "creator", "login"),
            "status": ref.get(n, "latestStatus", "state"),
            "status_updated_at": ref.parse_ts(ref.get(n, "latestStatus", "createdAt")),
        }
        for row, _, repo, _, n in ref.nodes(root, "deployments")
    ]
    check(jobs.scan_deployment_pages(spark, root), want, cols)


def test_scan_issue_pages(spark, root):
    cols = ["page_id", "repository", "issue_number", "title", "body", "state", "labels", "author"]
    want = [
        {
            "page_id": row["page_id"],
            "repository": repo,
            "issue_number": n.get("number"),
            "title": n.get("title"),
            "body": n.get("bodyText"),
            "state": n.get("state"),
            "labels": None if n.get("labels") is None else [ref.get(x, "name") for x in (ref.get(n, "labels", "nodes") or [])][:20],
            "author": ref.get(n, "author", "login"),
        }
        for row, _, repo, _, n in ref.nodes(root, "issues")
    ]
    check(jobs.scan_issue_pages(spark, root), want, cols)


def test_scan_team_responses(spark, root):
    import json

    want = []
    for r in ref.rows(root, "team_responses"):
        if r["status_code"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except (ValueError, TypeError):
            continue
        if not isinstance(body, list):
            continue
        for pos, team in enumerate(body):
            team = team if isinstance(team, dict) else {}
            want.append({"response_id": r["response_id"], "position": pos, "team_name": team.get("name"), "slug": team.get("slug")})
    check(jobs.scan_team_responses(spark, root), want, ["response_id", "position", "team_name", "slug"])


def test_normalize_pull_requests(spark, root):
    cols = ref.PR_COLUMNS + ["page_id"]
    check(jobs.normalize_pull_requests(spark, root), list(ref.pr_obs(root)), cols)


def test_normalize_incidents(spark, root):
    cols = [c for c in ref.INCIDENT_COLUMNS if c != "product"] + ["page_id"]
    check(jobs.normalize_incidents(spark, root), list(ref.incident_obs(root)), cols)


def test_extract_form_field(spark, root):
    cols = ["page_id", "repository", "issue_number", "product"]
    want = {(o["page_id"], o["repository"], o["issue_number"]): o for o in ref.incident_obs(root)}
    check(jobs.extract_form_field(spark, root), list(want.values()), cols)


def test_filter_merged_prs(spark, root):
    df = jobs.filter_merged_prs(spark, root)
    want = ref.merged_prs(list(ref.pr_obs(root)))
    got = compare.spark_rows(df.select("page_id", "repository", "pr_number"))
    assert got == ref_rows(want, ["page_id", "repository", "pr_number"])


def test_filter_incident_labels(spark, root):
    df = jobs.filter_incident_labels(spark, root)
    want = [o for o in ref.incident_obs(root) if ref.labelled(o["labels"])]
    check(df, want, ["page_id", "repository", "issue_number", "labels"])


def test_repository_teams(spark, root):
    got = {r.repository: r.team for r in jobs.repository_teams(spark, root).collect()}
    assert got == ref.teams(root)


def test_merge_deployments(spark, root):
    obs = [o for o in ref.deployment_obs(root) if o["commit_sha"] is not None and o["deployment_id"] is not None]
    want = ref.status_merge(ref.stored(root, "deployments", ref.DEPLOYMENT_COLUMNS), obs)
    check(jobs.merge_deployments(spark, root), want, ref.DEPLOYMENT_COLUMNS)


def test_merge_pull_requests(spark, root):
    obs = ref.merged_prs(list(ref.pr_obs(root)))
    want = ref.upsert(ref.stored(root, "pull_requests", ref.PR_COLUMNS), obs, ["repository", "pr_number"], ref.PR_COLUMNS)
    check(jobs.merge_pull_requests(spark, root), want, ref.PR_COLUMNS)


def test_merge_incidents(spark, root):
    obs = [o for o in ref.incident_obs(root) if ref.labelled(o["labels"])]
    want = ref.upsert(ref.stored(root, "incidents", ref.INCIDENT_COLUMNS), obs, ["repository", "issue_number"], ref.INCIDENT_COLUMNS)
    check(jobs.merge_incidents(spark, root), want, ref.INCIDENT_COLUMNS)


def test_merge_repositories(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=24)
    names = [o["repository"] for o in ref.deployment_obs(root) if o["created_at"] is not None and o["created_at"] >= since]
    cols = ["name", "team", "product", "is_active", "created_at", "updated_at"]
    want = ref.merge_repositories(ref.stored(root, "repositories", cols), names, ref.teams(root), ref.AS_OF)
    check(jobs.merge_repositories(spark, root), want, cols)


def test_collect_deployments(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=24)
    obs = [
        o for o in ref.deployment_obs(root)
        if o["created_at"] is not None and o["created_at"] >= since and o["commit_sha"] is not None
    ]
    want = ref.insert_only(ref.stored(root, "deployments", ref.DEPLOYMENT_COLUMNS), obs)
    check(jobs.collect_deployments(spark, root), want, ref.DEPLOYMENT_COLUMNS)


def test_collect_pull_requests(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=48)
    obs = [o for o in ref.merged_prs(list(ref.pr_obs(root))) if o["merged_at"] >= since]
    want = ref.upsert(ref.stored(root, "pull_requests", ref.PR_COLUMNS), obs, ["repository", "pr_number"], ref.PR_COLUMNS)
    check(jobs.collect_pull_requests(spark, root), want, ref.PR_COLUMNS)


def test_collect_incidents(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=24)
    obs = [o for o in ref.incident_obs(root) if ref.labelled(o["labels"]) and o["created_at"] is not None and o["created_at"] >= since]
    want = ref.upsert(ref.stored(root, "incidents", ref.INCIDENT_COLUMNS), obs, ["repository", "issue_number"], ref.INCIDENT_COLUMNS)
    check(jobs.collect_incidents(spark, root), want, ref.INCIDENT_COLUMNS)


def test_pull_request_summary(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=48)
    keys = {(o["repository"], o["pr_number"]) for o in ref.pr_obs(root)
            if o["base_branch"] == "main" and o["merged_at"] is not None and o["merged_at"] >= since}
    got = {(r.dimension, r.value): r["count"] for r in jobs.pull_request_summary(spark, root).collect()}
    assert got[("total", None)] == len(keys)
    assert got[("repositories", None)] == len({k[0] for k in keys})
    per_repo = {}
    for repo, _ in keys:
        per_repo[repo] = per_repo.get(repo, 0) + 1
    assert {k[1]: v for k, v in got.items() if k[0] == "repository"} == per_repo


def test_incident_summary(spark, root):
    since = ref.AS_OF - dt.timedelta(hours=24)
    latest = {}
    for o in ref.incident_obs(root):
        if ref.labelled(o["labels"]) and o["created_at"] is not None and o["created_at"] >= since:
            key = (o["repository"], o["issue_number"])
            rank = o["_order"][:2]
            if key not in latest or rank >= latest[key][0]:
                latest[key] = (rank, o["state"])
    got = {(r.dimension, r.value): r["count"] for r in jobs.incident_summary(spark, root).collect()}
    assert got[("total", None)] == len(latest)
    states = {}
    for _, s in latest.values():
        states[s] = states.get(s, 0) + 1
    assert {k[1]: v for k, v in got.items() if k[0] == "state"} == states


def test_constraint_violations_flag_missing_commits(spark, root):
    df = jobs.constraint_violations(spark, root)
    missing = {o["deployment_id"] for o in ref.deployment_obs(root) if o["commit_sha"] is None}
    flagged = {r.record_key for r in df.where("kind = 'deployments' AND column = 'commit_sha' AND rule = 'not_null'").collect()}
    assert flagged == missing


RULES = {
    "deployments": ([("deployment_id", 255, True), ("repository", 255, True), ("environment", 50, True), ("commit_sha", 40, True),
                     ("created_at", None, True), ("creator", 255, False), ("status", 50, False)], lambda o: o["deployment_id"]),
    "pull_requests": ([("pr_number", None, True), ("repository", 255, True), ("title", 500, False), ("author", 255, False),
                       ("created_at", None, True), ("merged_at", None, True), ("merge_commit_sha", 40, True), ("base_branch", 255, True)],
                      lambda o: None if o["repository"] is None or o["pr_number"] is None else f"{o['repository']}#{o['pr_number']}"),
    "incidents": ([("issue_number", None, True), ("repository", 255, True), ("title", 500, False), ("created_at", None, True),
                   ("state", 50, True), ("product", 255, False), ("creator", 255, False), ("url", 500, False)],
                  lambda o: None if o["repository"] is None or o["issue_number"] is None else f"{o['repository']}#{o['issue_number']}"),
}


def test_constraint_violations_brute_force(spark, root):
    rows = set()
    sources = {
        "deployments": list(ref.deployment_obs(root)),
        "pull_requests": [o for o in ref.pr_obs(root) if o["base_branch"] == "main"],
        "incidents": list(ref.incident_obs(root)),
    }
    for kind, records in sources.items():
        rules, key = RULES[kind]
        for o in records:
            for column, max_len, not_null in rules:
                v = o[column]
                if not_null and v is None:
                    rows.add((kind, o["page_id"], key(o), column, "not_null"))
                if max_len is not None and isinstance(v, str) and len(v) > max_len:
                    rows.add((kind, o["page_id"], key(o), column, "too_long"))
    got = {tuple(r) for r in jobs.constraint_violations(spark, root).collect()}
    assert got == rows
