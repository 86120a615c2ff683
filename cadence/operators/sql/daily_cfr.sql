WITH d AS (
  SELECT d.deployment_id, d.repository, d.created_at,
         EXISTS (SELECT 1 FROM incidents i
                 WHERE i.repository = d.repository
                   AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
  WHERE d.created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 30 DAY
    AND lower(rtrim(d.status)) = 'success'
    AND lower(rtrim(d.environment)) = 'production'
), g AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, repository,
         count(*) AS n, count(*) FILTER (WHERE hit) AS h
  FROM d GROUP BY 1, 2
)
SELECT date, repository, CAST(n AS BIGINT) AS total_deployments, CAST(h AS BIGINT) AS deployments_with_incidents,
       CAST(CAST((20000 * h + n) // (2 * n) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) AS cfr_percentage
FROM g
ORDER BY date DESC, repository
