WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM pull_request_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repos AS (
  SELECT page_id, collected_at, unnest(CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[])) AS repo FROM ok
), nodes AS (
  SELECT page_id, collected_at,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         unnest(CAST(json_extract(repo, '$.pullRequests.nodes') AS JSON[])) AS n
  FROM repos
), scanned AS (
SELECT page_id, collected_at, repository,
       TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS pr_number,
       json_extract_string(n, '$.title') AS title,
       TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(json_extract_string(n, '$.mergedAt') AS TIMESTAMPTZ) AS merged_at,
       json_extract_string(n, '$.baseRefName') AS base_branch,
       json_extract_string(n, '$.mergeCommit.oid') AS merge_commit_sha,
       json_extract_string(n, '$.author.login') AS author,
       TRY_CAST(json_extract_string(n, '$.commits.nodes[0].commit.authoredDate') AS TIMESTAMPTZ) AS first_commit_authored_at
FROM nodes)
SELECT * FROM scanned
WHERE base_branch = 'main' AND merged_at IS NOT NULL AND merge_commit_sha IS NOT NULL AND merge_commit_sha <> ''
