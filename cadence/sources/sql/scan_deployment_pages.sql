WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM deployment_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repos AS (
  SELECT page_id, collected_at, unnest(CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[])) AS repo FROM ok
), nodes AS (
  SELECT page_id, collected_at,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         unnest(CAST(json_extract(repo, '$.deployments.nodes') AS JSON[])) AS n
  FROM repos
)
SELECT page_id, collected_at, repository,
       json_extract_string(n, '$.id') AS deployment_id,
       TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
       json_extract_string(n, '$.environment') AS environment,
       json_extract_string(n, '$.commit.oid') AS commit_sha,
       json_extract_string(n, '$.commit.author.user.login') AS commit_author,
       json_extract_string(n, '$.creator.login') AS creator,
       json_extract_string(n, '$.latestStatus.state') AS status,
       TRY_CAST(json_extract_string(n, '$.latestStatus.createdAt') AS TIMESTAMPTZ) AS status_updated_at
FROM nodes
