WITH f AS (
  SELECT d.repository, d.deployment_id,
         EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
)
SELECT repository, CAST(count(DISTINCT deployment_id) AS BIGINT) AS total_deployments,
       CAST(count(DISTINCT deployment_id) FILTER (WHERE hit) AS BIGINT) AS deployments_with_incidents,
       100.0 * count(DISTINCT deployment_id) FILTER (WHERE hit) / count(DISTINCT deployment_id) AS cfr_percent
FROM f GROUP BY repository
