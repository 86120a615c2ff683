SELECT d.deployment_id, d.repository, d.environment, d.created_at, d.status,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                   AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) THEN 1 ELSE 0 END AS INTEGER) AS has_incident
FROM deployments d
