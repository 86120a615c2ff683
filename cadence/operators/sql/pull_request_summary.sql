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
), prs AS (
  SELECT DISTINCT repository, TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS pr_number
  FROM nodes
  WHERE json_extract_string(n, '$.baseRefName') = 'main'
    AND TRY_CAST(json_extract_string(n, '$.mergedAt') AS TIMESTAMPTZ) >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 48 HOUR
)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS count FROM prs
UNION ALL SELECT 'repositories', NULL, CAST(count(DISTINCT repository) AS BIGINT) FROM prs
UNION ALL SELECT 'repository', repository, CAST(count(*) AS BIGINT) FROM prs GROUP BY repository
