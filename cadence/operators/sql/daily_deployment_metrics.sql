SELECT CAST(timezone('UTC', created_at) AS DATE) AS date,
       repository,
       lower(rtrim(environment)) AS environment,
       CAST(count(*) AS BIGINT) AS total_deployments,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS BIGINT) AS successful_deployments,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('failure', 'error')) AS BIGINT) AS failed_deployments
FROM deployments
GROUP BY 1, 2, 3
