WITH g AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, repository, lower(rtrim(environment)) AS env,
         count(*) AS t,
         count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS s,
         count(*) FILTER (WHERE lower(rtrim(status)) IN ('failure', 'error')) AS f
  FROM deployments WHERE created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
  GROUP BY 1, 2, 3
)
SELECT m.date, m.repository, m.environment,
       CAST(coalesce(g.t, m.total_deployments) AS BIGINT) AS total_deployments,
       CAST(coalesce(g.s, m.successful_deployments) AS BIGINT) AS successful_deployments,
       CAST(coalesce(g.f, m.failed_deployments) AS BIGINT) AS failed_deployments,
       CASE WHEN g.t IS NULL THEN m.calculated_at ELSE TIMESTAMPTZ '2026-12-01 00:00:00+00' END AS calculated_at
FROM deployment_metrics_daily m
LEFT JOIN g ON g.date = m.date AND g.repository = m.repository AND g.env = lower(rtrim(m.environment))
UNION ALL
SELECT g.date, g.repository, g.env, CAST(g.t AS BIGINT), CAST(g.s AS BIGINT), CAST(g.f AS BIGINT), TIMESTAMPTZ '2026-12-01 00:00:00+00'
FROM g WHERE NOT EXISTS (SELECT 1 FROM deployment_metrics_daily m
                         WHERE g.date = m.date AND g.repository = m.repository AND g.env = lower(rtrim(m.environment)))
