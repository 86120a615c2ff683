WITH c AS (
  SELECT repository, count(*) AS n, count(*) / 120.0 AS r
  FROM deployments
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-08-03' AND DATE '2026-11-30'
  GROUP BY repository
)
SELECT repository, CAST(n AS BIGINT) AS deployments, CAST(r AS DOUBLE) AS per_day,
       CASE WHEN r > 1 THEN 'Elite' WHEN r >= 1.0 / 30 THEN 'High' WHEN r >= 1.0 / 180 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN r > 1 THEN 'Elite (multiple per day)' WHEN r >= 1.0 / 30 THEN 'High (daily to monthly)'
            WHEN r >= 1.0 / 180 THEN 'Medium (monthly to twice a year)' ELSE 'Low (under twice a year)' END AS label
FROM c
