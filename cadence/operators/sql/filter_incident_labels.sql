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
), issues AS (
  SELECT page_id, collected_at, repository, n,
         TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS issue_number,
         coalesce(list_slice(list_transform(CAST(json_extract(n, '$.labels.nodes') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 1, 20), CAST([] AS VARCHAR[])) AS labels
  FROM nodes
), labelled AS (
  SELECT *, list_transform(labels, lambda x: lower(x)) AS low FROM issues
)
SELECT page_id, repository, issue_number,
       CASE WHEN coalesce(json_type(json_extract(n, '$.labels')), 'NULL') = 'NULL' THEN NULL ELSE labels END AS labels
FROM labelled
WHERE (list_contains(low, 'incident') OR list_contains(low, 'production-incident'))
  AND (list_contains(low, 'production') OR list_contains(low, 'environment:production') OR list_contains(low, 'env:production'))
