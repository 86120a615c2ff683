SELECT repository, lower(rtrim(environment)) AS environment, CAST(count(*) AS BIGINT) AS total_deployments
FROM deployments
GROUP BY 1, 2
ORDER BY total_deployments DESC, repository, environment
