SELECT CAST(count(DISTINCT d.deployment_id) AS BIGINT) AS deployment_count,
       CAST(count(DISTINCT CASE WHEN i.issue_number IS NOT NULL THEN (i.repository, i.issue_number) END) AS BIGINT) AS incident_count
FROM deployments d
LEFT JOIN incidents i
  ON i.repository = d.repository
 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR
WHERE d.created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 DAY
