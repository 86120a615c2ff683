WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM pull_request_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repo_lists AS (
  SELECT page_id, collected_at, CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[]) AS rl FROM ok
), repos AS (
  SELECT page_id, collected_at, unnest(rl) AS repo, generate_subscripts(rl, 1) AS rp FROM repo_lists
), node_lists AS (
  SELECT page_id, collected_at, rp,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         CAST(json_extract(repo, '$.pullRequests.nodes') AS JSON[]) AS nl
  FROM repos
), nodes AS (
  SELECT page_id, collected_at, rp, repository, unnest(nl) AS n, generate_subscripts(nl, 1) AS np FROM node_lists
), obs AS (
  SELECT TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS pr_number, repository,
         json_extract_string(n, '$.title') AS title,
         CASE WHEN coalesce(json_type(json_extract(n, '$.author')), 'NULL') = 'NULL' THEN 'unknown' ELSE json_extract_string(n, '$.author.login') END AS author,
         TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(json_extract_string(n, '$.mergedAt') AS TIMESTAMPTZ) AS merged_at,
         json_extract_string(n, '$.mergeCommit.oid') AS merge_commit_sha,
         json_extract_string(n, '$.baseRefName') AS base_branch,
         TRY_CAST(json_extract_string(n, '$.commits.nodes[0].commit.authoredDate') AS TIMESTAMPTZ) AS first_commit_date,
         collected_at, (collected_at, page_id, rp, np) AS ord
  FROM nodes
), kept AS (
  SELECT * FROM obs WHERE base_branch = 'main' AND merged_at IS NOT NULL AND merge_commit_sha IS NOT NULL AND merge_commit_sha <> ''
), per_key AS (
  SELECT repository, pr_number,
         arg_max({'title': title, 'author': author, 'merged_at': merged_at, 'merge_commit_sha': merge_commit_sha,
                  'base_branch': base_branch, 'first_commit_date': first_commit_date, 'collected_at': collected_at}, ord) AS l,
         arg_min(created_at, ord) AS first_created
  FROM kept WHERE repository IS NOT NULL AND pr_number IS NOT NULL GROUP BY repository, pr_number
)
SELECT s.* FROM pull_requests s WHERE NOT EXISTS (SELECT 1 FROM per_key b WHERE b.repository = s.repository AND b.pr_number = s.pr_number)
UNION ALL
SELECT b.pr_number, b.repository, b.l.title, b.l.author, coalesce(s.created_at, b.first_created) AS created_at, b.l.merged_at,
       b.l.merge_commit_sha, b.l.base_branch, b.l.first_commit_date, b.l.collected_at
FROM per_key b LEFT JOIN pull_requests s ON s.repository = b.repository AND s.pr_number = b.pr_number
