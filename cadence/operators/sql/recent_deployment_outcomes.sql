SELECT repository,
       lower(rtrim(environment)) AS environment,
       CAST(count(*) AS BIGINT) AS deployment_count,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('failure', 'error')) AS BIGINT) AS failed
FROM deployments
WHERE created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY 1, 2
ORDER BY deployment_count DESC, repository, environment
