SELECT 'deployments' AS "table", CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT repository) AS BIGINT) AS unique_repos,
       min(collected_at) AS first_collection, max(collected_at) AS last_collection FROM deployments
UNION ALL
SELECT 'pull_requests', CAST(count(*) AS BIGINT), CAST(count(DISTINCT repository) AS BIGINT), min(collected_at), max(collected_at) FROM pull_requests
UNION ALL
SELECT 'incidents', CAST(count(*) AS BIGINT), CAST(count(DISTINCT repository) AS BIGINT), min(collected_at), max(collected_at) FROM incidents
