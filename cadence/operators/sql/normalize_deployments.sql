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
SELECT json_extract_string(n, '$.id') AS deployment_id,
       repository,
       json_extract_string(n, '$.environment') AS environment,
       json_extract_string(n, '$.commit.oid') AS commit_sha,
       TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
       CASE WHEN coalesce(json_type(json_extract(n, '$.creator')), 'NULL') = 'NULL' THEN 'unknown'
            ELSE json_extract_string(n, '$.creator.login') END AS creator,
       CASE WHEN coalesce(json_type(json_extract(n, '$.latestStatus')), 'NULL') = 'NULL' THEN 'pending'
            ELSE json_extract_string(n, '$.latestStatus.state') END AS status,
       CASE WHEN coalesce(json_type(json_extract(n, '$.latestStatus')), 'NULL') = 'NULL' THEN NULL
            ELSE TRY_CAST(json_extract_string(n, '$.latestStatus.createdAt') AS TIMESTAMPTZ) END AS status_updated_at,
       collected_at,
       page_id
FROM nodes
