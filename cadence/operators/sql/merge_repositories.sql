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
), t_ok AS (
  SELECT response_id, repository, collected_at, CAST(body AS JSON) AS doc FROM team_responses
  WHERE status_code = 200 AND coalesce(json_valid(body), false) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), t_latest AS (
  SELECT repository, arg_max(doc, (collected_at, response_id)) AS doc FROM t_ok GROUP BY repository
), teams AS (
  SELECT repository,
         CASE WHEN json_array_length(doc) = 0 THEN NULL
              ELSE array_to_string(list_filter(list_transform(CAST(doc AS JSON[]), lambda x: json_extract_string(x, '$.name')), lambda y: y IS NOT NULL), ', ') END AS team
  FROM t_latest
), batch AS (
  SELECT DISTINCT o.repository AS name,
         CASE WHEN length(o.repository) - length(replace(o.repository, '/', '')) = 1 THEN t.team END AS new_team
  FROM obs o LEFT JOIN teams t ON t.repository = o.repository
  WHERE o.repository IS NOT NULL AND o.created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
)
SELECT s.* FROM repositories s WHERE s.name NOT IN (SELECT name FROM batch)
UNION ALL
SELECT s.name,
       CASE WHEN s.team IS NULL AND b.new_team IS NOT NULL THEN b.new_team ELSE s.team END,
       s.product, s.is_active, s.created_at,
       CASE WHEN s.team IS NULL AND b.new_team IS NOT NULL THEN TIMESTAMPTZ '2026-12-01 00:00:00+00' ELSE s.updated_at END
FROM repositories s JOIN batch b ON b.name = s.name
UNION ALL
SELECT b.name, b.new_team, CAST(NULL AS VARCHAR), true, TIMESTAMPTZ '2026-12-01 00:00:00+00', TIMESTAMPTZ '2026-12-01 00:00:00+00'
FROM batch b WHERE b.name NOT IN (SELECT name FROM repositories)
