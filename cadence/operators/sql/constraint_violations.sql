WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM deployment_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repo_lists AS (
  SELECT page_id, collected_at, CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[]) AS rl FROM ok
), repos AS (
  SELECT page_id, collected_at, unnest(rl) AS repo, generate_subscripts(rl, 1) AS rp FROM repo_lists
), node_lists AS (
  SELECT page_id, collected_at, rp,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         CAST(json_extract(repo, '$.deployments.nodes') AS JSON[]) AS nl
  FROM repos
), nodes AS (
  SELECT page_id, collected_at, rp, repository, unnest(nl) AS n, generate_subscripts(nl, 1) AS np FROM node_lists
), obs AS (
  SELECT json_extract_string(n, '$.id') AS deployment_id, repository,
         json_extract_string(n, '$.environment') AS environment,
         json_extract_string(n, '$.commit.oid') AS commit_sha,
         TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         CASE WHEN coalesce(json_type(json_extract(n, '$.creator')), 'NULL') = 'NULL' THEN 'unknown' ELSE json_extract_string(n, '$.creator.login') END AS creator,
         CASE WHEN coalesce(json_type(json_extract(n, '$.latestStatus')), 'NULL') = 'NULL' THEN 'pending' ELSE json_extract_string(n, '$.latestStatus.state') END AS status,
         CASE WHEN coalesce(json_type(json_extract(n, '$.latestStatus')), 'NULL') = 'NULL' THEN NULL
              ELSE TRY_CAST(json_extract_string(n, '$.latestStatus.createdAt') AS TIMESTAMPTZ) END AS status_updated_at,
         collected_at, (collected_at, page_id, rp, np) AS ord
  FROM nodes
), d_rows AS (SELECT obs.*, ord[2] AS page_id FROM obs), p_ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM pull_request_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), p_repo_lists AS (
  SELECT page_id, collected_at, CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[]) AS rl FROM p_ok
), p_repos AS (
  SELECT page_id, collected_at, unnest(rl) AS repo, generate_subscripts(rl, 1) AS rp FROM p_repo_lists
), p_node_lists AS (
  SELECT page_id, collected_at, rp,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         CAST(json_extract(repo, '$.pullRequests.nodes') AS JSON[]) AS nl
  FROM p_repos
), p_nodes AS (
  SELECT page_id, collected_at, rp, repository, unnest(nl) AS n, generate_subscripts(nl, 1) AS np FROM p_node_lists
), p_obs AS (
  SELECT TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS pr_number, repository,
         json_extract_string(n, '$.title') AS title,
         CASE WHEN coalesce(json_type(json_extract(n, '$.author')), 'NULL') = 'NULL' THEN 'unknown' ELSE json_extract_string(n, '$.author.login') END AS author,
         TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(json_extract_string(n, '$.mergedAt') AS TIMESTAMPTZ) AS merged_at,
         json_extract_string(n, '$.mergeCommit.oid') AS merge_commit_sha,
         json_extract_string(n, '$.baseRefName') AS base_branch,
         TRY_CAST(json_extract_string(n, '$.commits.nodes[0].commit.authoredDate') AS TIMESTAMPTZ) AS first_commit_date,
         collected_at, (collected_at, page_id, rp, np) AS ord
  FROM p_nodes
), p_rows AS (SELECT p_obs.*, ord[2] AS page_id FROM p_obs WHERE base_branch = 'main'), i_ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM issue_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), i_repo_lists AS (
  SELECT page_id, collected_at, CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[]) AS rl FROM i_ok
), i_repos AS (
  SELECT page_id, collected_at, unnest(rl) AS repo, generate_subscripts(rl, 1) AS rp FROM i_repo_lists
), i_node_lists AS (
  SELECT page_id, collected_at, rp,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         CAST(json_extract(repo, '$.issues.nodes') AS JSON[]) AS nl
  FROM i_repos
), i_nodes AS (
  SELECT page_id, collected_at, rp, repository, unnest(nl) AS n, generate_subscripts(nl, 1) AS np FROM i_node_lists
), i_obs AS (
  SELECT TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS issue_number, repository,
         json_extract_string(n, '$.title') AS title,
         TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(json_extract_string(n, '$.closedAt') AS TIMESTAMPTZ) AS closed_at,
         lower(json_extract_string(n, '$.state')) AS state,
         coalesce(list_slice(list_transform(CAST(json_extract(n, '$.labels.nodes') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 1, 20), CAST([] AS VARCHAR[])) AS labels,
         -- Product: first non-blank line after the form heading, Unicode white space stripped.
         nullif(regexp_replace(regexp_extract(json_extract_string(n, '$.bodyText'),
             '### Product Affected[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][^\n]*)', 1),
             '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product,
         CASE WHEN coalesce(json_type(json_extract(n, '$.author')), 'NULL') = 'NULL' THEN 'unknown' ELSE json_extract_string(n, '$.author.login') END AS creator,
         json_extract_string(n, '$.url') AS url,
         collected_at, (collected_at, page_id, rp, np) AS ord
  FROM i_nodes
), i_labelled AS (
  SELECT *, list_transform(labels, lambda x: lower(x)) AS low FROM i_obs
), i_production AS (
  SELECT * FROM i_labelled
  WHERE (list_contains(low, 'incident') OR list_contains(low, 'production-incident'))
    AND (list_contains(low, 'production') OR list_contains(low, 'environment:production') OR list_contains(low, 'env:production'))
), i_rows AS (SELECT i_obs.*, ord[2] AS page_id FROM i_obs)
SELECT 'deployments' AS kind, page_id, deployment_id AS record_key, 'deployment_id' AS "column", 'not_null' AS rule FROM d_rows WHERE deployment_id IS NULL
UNION
SELECT 'deployments', page_id, deployment_id, 'deployment_id', 'too_long' FROM d_rows WHERE length(deployment_id) > 255
UNION
SELECT 'deployments' AS kind, page_id, deployment_id AS record_key, 'repository' AS "column", 'not_null' AS rule FROM d_rows WHERE repository IS NULL
UNION
SELECT 'deployments', page_id, deployment_id, 'repository', 'too_long' FROM d_rows WHERE length(repository) > 255
UNION
SELECT 'deployments' AS kind, page_id, deployment_id AS record_key, 'environment' AS "column", 'not_null' AS rule FROM d_rows WHERE environment IS NULL
UNION
SELECT 'deployments', page_id, deployment_id, 'environment', 'too_long' FROM d_rows WHERE length(environment) > 50
UNION
SELECT 'deployments' AS kind, page_id, deployment_id AS record_key, 'commit_sha' AS "column", 'not_null' AS rule FROM d_rows WHERE commit_sha IS NULL
UNION
SELECT 'deployments', page_id, deployment_id, 'commit_sha', 'too_long' FROM d_rows WHERE length(commit_sha) > 40
UNION
SELECT 'deployments' AS kind, page_id, deployment_id AS record_key, 'created_at' AS "column", 'not_null' AS rule FROM d_rows WHERE created_at IS NULL
UNION
SELECT 'deployments', page_id, deployment_id, 'creator', 'too_long' FROM d_rows WHERE length(creator) > 255
UNION
SELECT 'deployments', page_id, deployment_id, 'status', 'too_long' FROM d_rows WHERE length(status) > 50
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'pr_number' AS "column", 'not_null' AS rule FROM p_rows WHERE pr_number IS NULL
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'repository' AS "column", 'not_null' AS rule FROM p_rows WHERE repository IS NULL
UNION
SELECT 'pull_requests', page_id, repository || '#' || CAST(pr_number AS VARCHAR), 'title', 'too_long' FROM p_rows WHERE length(title) > 500
UNION
SELECT 'pull_requests', page_id, repository || '#' || CAST(pr_number AS VARCHAR), 'author', 'too_long' FROM p_rows WHERE length(author) > 255
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'created_at' AS "column", 'not_null' AS rule FROM p_rows WHERE created_at IS NULL
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'merged_at' AS "column", 'not_null' AS rule FROM p_rows WHERE merged_at IS NULL
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'merge_commit_sha' AS "column", 'not_null' AS rule FROM p_rows WHERE merge_commit_sha IS NULL
UNION
SELECT 'pull_requests', page_id, repository || '#' || CAST(pr_number AS VARCHAR), 'merge_commit_sha', 'too_long' FROM p_rows WHERE length(merge_commit_sha) > 40
UNION
SELECT 'pull_requests' AS kind, page_id, repository || '#' || CAST(pr_number AS VARCHAR) AS record_key, 'base_branch' AS "column", 'not_null' AS rule FROM p_rows WHERE base_branch IS NULL
UNION
SELECT 'pull_requests', page_id, repository || '#' || CAST(pr_number AS VARCHAR), 'base_branch', 'too_long' FROM p_rows WHERE length(base_branch) > 255
UNION
SELECT 'incidents' AS kind, page_id, repository || '#' || CAST(issue_number AS VARCHAR) AS record_key, 'issue_number' AS "column", 'not_null' AS rule FROM i_rows WHERE issue_number IS NULL
UNION
SELECT 'incidents' AS kind, page_id, repository || '#' || CAST(issue_number AS VARCHAR) AS record_key, 'repository' AS "column", 'not_null' AS rule FROM i_rows WHERE repository IS NULL
UNION
SELECT 'incidents', page_id, repository || '#' || CAST(issue_number AS VARCHAR), 'title', 'too_long' FROM i_rows WHERE length(title) > 500
UNION
SELECT 'incidents' AS kind, page_id, repository || '#' || CAST(issue_number AS VARCHAR) AS record_key, 'created_at' AS "column", 'not_null' AS rule FROM i_rows WHERE created_at IS NULL
UNION
SELECT 'incidents' AS kind, page_id, repository || '#' || CAST(issue_number AS VARCHAR) AS record_key, 'state' AS "column", 'not_null' AS rule FROM i_rows WHERE state IS NULL
UNION
SELECT 'incidents', page_id, repository || '#' || CAST(issue_number AS VARCHAR), 'state', 'too_long' FROM i_rows WHERE length(state) > 50
UNION
SELECT 'incidents', page_id, repository || '#' || CAST(issue_number AS VARCHAR), 'product', 'too_long' FROM i_rows WHERE length(product) > 255
UNION
SELECT 'incidents', page_id, repository || '#' || CAST(issue_number AS VARCHAR), 'creator', 'too_long' FROM i_rows WHERE length(creator) > 255
UNION
SELECT 'incidents', page_id, repository || '#' || CAST(issue_number AS VARCHAR), 'url', 'too_long' FROM i_rows WHERE length(url) > 500
