WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM deployment_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repos AS (
  SELECT collected_at, unnest(CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[])) AS repo FROM ok
), nodes AS (
  SELECT collected_at, json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS name,
         unnest(CAST(json_extract(repo, '$.deployments.nodes') AS JSON[])) AS n
  FROM repos
), seen AS (
  SELECT name, min(collected_at) AS first_seen FROM nodes
  WHERE name IS NOT NULL AND TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) >= collected_at - INTERVAL 24 HOUR
  GROUP BY name
), usable AS (
  SELECT repository, collected_at, response_id, CAST(CAST(body AS JSON) AS JSON[]) AS teams FROM team_responses
  WHERE status_code = 200 AND coalesce(json_valid(body), false) AND json_type(CAST(body AS JSON)) = 'ARRAY' AND json_array_length(CAST(body AS JSON)) > 0
    AND len(repository) - len(replace(repository, '/', '')) = 1
), answers AS (
  SELECT repository, arg_min({'at': collected_at, 'team': array_to_string(list_transform(teams, lambda t: json_extract_string(t, '$.name')), ', ')}, (collected_at, response_id)) AS a
  FROM usable GROUP BY repository
), both_sides AS (
  SELECT s.*, e.name AS seen_name, e.first_seen, a.a.team AS answer, a.a.at AS answered_at,
         s.name IS NULL AS new, e.name IS NOT NULL AND (s.name IS NULL OR (s.team IS NULL AND a.a.team IS NOT NULL)) AS changed
  FROM registry_snapshot s FULL OUTER JOIN seen e ON e.name = s.name LEFT JOIN answers a ON a.repository = e.name
)
SELECT coalesce(name, seen_name) AS name, CASE WHEN changed THEN answer ELSE team END AS team, product,
       CASE WHEN new THEN true ELSE is_active END AS is_active, coalesce(created_at, first_seen) AS created_at,
       CASE WHEN changed THEN greatest(first_seen, coalesce(answered_at, first_seen)) ELSE updated_at END AS updated_at
FROM both_sides
