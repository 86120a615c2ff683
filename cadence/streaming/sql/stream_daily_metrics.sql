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
), kept AS (SELECT * FROM obs WHERE commit_sha IS NOT NULL AND deployment_id IS NOT NULL AND created_at >= collected_at - INTERVAL 24 HOUR),
first_seen AS (
  SELECT deployment_id, arg_min({'repository': repository, 'environment': environment, 'created_at': created_at, 'status': status}, ord) AS f
  FROM kept GROUP BY deployment_id
)
SELECT CAST(timezone('UTC', f.created_at) AS DATE) AS date, f.repository AS repository, lower(rtrim(f.environment)) AS environment,
       CAST(count(*) AS BIGINT) AS total_deployments,
       CAST(count(*) FILTER (WHERE lower(rtrim(f.status)) = 'success') AS BIGINT) AS successful_deployments,
       CAST(count(*) FILTER (WHERE lower(rtrim(f.status)) IN ('failure', 'error')) AS BIGINT) AS failed_deployments
FROM first_seen GROUP BY 1, 2, 3
