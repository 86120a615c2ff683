SELECT 'deployments' AS "table", CAST(count(*) AS BIGINT) AS row_count FROM deployments
UNION ALL SELECT 'pull_requests', CAST(count(*) AS BIGINT) FROM pull_requests
UNION ALL SELECT 'incidents', CAST(count(*) AS BIGINT) FROM incidents
UNION ALL SELECT 'repositories', CAST(count(*) AS BIGINT) FROM repositories
UNION ALL SELECT 'deployment_metrics_daily', CAST(count(*) AS BIGINT) FROM deployment_metrics_daily
