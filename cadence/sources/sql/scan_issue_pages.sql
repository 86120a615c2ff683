WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM issue_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repos AS (
  SELECT page_id, collected_at, unnest(CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[])) AS repo FROM ok
), nodes AS (
  SELECT page_id, collected_at,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         unnest(CAST(json_extract(repo, '$.issues.nodes') AS JSON[])) AS n
  FROM repos
)
SELECT page_id, collected_at, repository,
       TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS issue_number,
       json_extract_string(n, '$.title') AS title,
       json_extract_string(n, '$.bodyText') AS body,
       TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(json_extract_string(n, '$.closedAt') AS TIMESTAMPTZ) AS closed_at,
       json_extract_string(n, '$.state') AS state,
       CASE WHEN json_type(json_extract(n, '$.labels')) IS NULL OR json_type(json_extract(n, '$.labels')) = 'NULL' THEN NULL
            ELSE coalesce(list_slice(list_transform(CAST(json_extract(n, '$.labels.nodes') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 1, 20), CAST([] AS VARCHAR[]))
       END AS labels,
       json_extract_string(n, '$.author.login') AS author,
       json_extract_string(n, '$.url') AS url
FROM nodes
