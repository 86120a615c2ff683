SELECT d.repository, d.deployment_id, d.environment, d.created_at AS deployment_time,
       i.issue_number, i.title AS incident_title, i.product, i.created_at AS incident_time,
       CAST(date_diff('minute', timezone('UTC', d.created_at), timezone('UTC', i.created_at)) AS BIGINT) AS minutes_after_deployment
FROM deployments d
JOIN incidents i
  ON i.repository = d.repository AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR
WHERE d.created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY
ORDER BY deployment_time DESC, incident_time ASC, d.deployment_id, i.issue_number
