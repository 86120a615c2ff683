WITH f AS (
  SELECT d.repository, d.deployment_id,
         EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
), c AS (
  SELECT repository, 100.0 * count(DISTINCT deployment_id) FILTER (WHERE hit) / count(DISTINCT deployment_id) AS p FROM f GROUP BY repository
)
SELECT repository, p AS cfr_percent,
       CASE WHEN p <= 5 THEN 'Elite' WHEN p <= 10 THEN 'High' WHEN p <= 15 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN p <= 5 THEN 'Elite (0-5%)' WHEN p <= 10 THEN 'High (5-10%)' WHEN p <= 15 THEN 'Medium (10-15%)' ELSE 'Low (>15%)' END AS label
FROM c
