SELECT 'deployments' AS view, CAST(count(*) AS BIGINT) AS row_count FROM deployments
UNION ALL SELECT 'pull_requests', CAST(count(*) AS BIGINT) FROM pull_requests
UNION ALL SELECT 'incidents', CAST(count(*) AS BIGINT) FROM incidents
UNION ALL SELECT 'repositories', CAST(count(*) AS BIGINT) FROM repositories
UNION ALL SELECT 'deployment_metrics_daily', CAST(count(*) AS BIGINT) FROM deployment_metrics_daily
UNION ALL SELECT 'vw_cfr_analysis', CAST(count(*) AS BIGINT)
  FROM deployments d LEFT JOIN incidents i
    ON i.repository = d.repository AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR
  WHERE lower(rtrim(d.environment)) = 'production' AND lower(rtrim(d.status)) = 'success'
UNION ALL SELECT 'vw_lead_time_analysis', CAST(count(*) AS BIGINT)
  FROM pull_requests p LEFT JOIN deployments d ON d.commit_sha = p.merge_commit_sha
