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
), kept AS (SELECT * FROM obs WHERE commit_sha IS NOT NULL AND deployment_id IS NOT NULL),
per_id AS (
  SELECT deployment_id,
         arg_min({'repository': repository, 'environment': environment, 'commit_sha': commit_sha, 'created_at': created_at,
                  'creator': creator, 'status': status, 'status_updated_at': status_updated_at, 'collected_at': collected_at}, ord) AS f,
         arg_max({'status': status, 'status_updated_at': status_updated_at}, (status_updated_at, ord)) FILTER (WHERE status_updated_at IS NOT NULL) AS best
  FROM kept GROUP BY deployment_id
)
SELECT s.* FROM deployments s WHERE NOT EXISTS (SELECT 1 FROM per_id b WHERE b.deployment_id = s.deployment_id)
UNION ALL
SELECT s.deployment_id, s.repository, s.environment, s.commit_sha, s.created_at, s.creator,
       CASE WHEN take THEN b.best.status ELSE s.status END,
       CASE WHEN take THEN b.best.status_updated_at ELSE s.status_updated_at END,
       s.collected_at
FROM (
  SELECT s.*, b.best,
         b.best IS NOT NULL
         AND (s.status_updated_at IS NULL OR b.best.status_updated_at >= s.status_updated_at)
         AND NOT (coalesce(lower(rtrim(s.status)) = 'success', false) AND coalesce(lower(rtrim(b.best.status)) = 'inactive', false)) AS take
  FROM deployments s JOIN per_id b USING (deployment_id)
) s JOIN per_id b USING (deployment_id)
UNION ALL
SELECT b.deployment_id, b.f.repository, b.f.environment, b.f.commit_sha, b.f.created_at, b.f.creator,
       CASE WHEN b.best IS NOT NULL THEN b.best.status ELSE b.f.status END,
       CASE WHEN b.best IS NOT NULL THEN b.best.status_updated_at ELSE b.f.status_updated_at END,
       b.f.collected_at
FROM per_id b WHERE NOT EXISTS (SELECT 1 FROM deployments s WHERE s.deployment_id = b.deployment_id)
