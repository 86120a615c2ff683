WITH f AS (
  SELECT d.repository, d.deployment_id,
         EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
), c AS (
  SELECT repository, count(DISTINCT deployment_id) AS n, count(DISTINCT deployment_id) FILTER (WHERE hit) AS h FROM f GROUP BY repository
)
SELECT repository, CAST(n AS BIGINT) AS deployments, CAST(h AS BIGINT) AS deployments_with_incidents, 100.0 * h / n AS cfr_percent,
       CASE WHEN 100.0 * h / n <= 5 THEN 'Elite' WHEN 100.0 * h / n <= 10 THEN 'High' WHEN 100.0 * h / n <= 15 THEN 'Medium' ELSE 'Low' END AS tier
FROM c ORDER BY cfr_percent DESC, repository
