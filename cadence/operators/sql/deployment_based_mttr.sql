WITH p AS (
  SELECT d.repository, d.deployment_id, d.created_at,
         bool_and(lower(rtrim(i.state)) = 'closed' AND i.closed_at IS NOT NULL) AS all_closed,
         max(i.closed_at) AS last_close
  FROM deployments d
  JOIN incidents i ON i.repository = d.repository AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR
  GROUP BY 1, 2, 3
)
SELECT repository, CAST(count(*) AS BIGINT) AS deployments_counted,
       quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', last_close)), 0.5) / 60.0 AS median_restore_hours
FROM p WHERE all_closed GROUP BY repository
