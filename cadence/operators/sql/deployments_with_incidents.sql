SELECT d.repository,
       CAST(count(DISTINCT d.deployment_id) FILTER (WHERE EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
             AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR)) AS BIGINT) AS deployments_with_incidents
FROM deployments d GROUP BY d.repository
