SELECT repository, CAST(count(DISTINCT deployment_id) AS BIGINT) AS total_deployments FROM deployments GROUP BY repository
