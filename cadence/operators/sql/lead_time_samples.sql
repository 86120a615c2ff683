SELECT p.repository, p.pr_number, p.title, p.created_at AS pr_created, p.merged_at AS pr_merged,
       d.deployment_id, d.created_at AS deployed_at, d.environment, d.status,
       CAST(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS BIGINT) AS lead_time_minutes,
       CAST(round(CAST(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS DECIMAL(20, 0)) / 60, 2) AS DECIMAL(10, 2)) AS lead_time_hours
FROM pull_requests p
JOIN deployments d ON d.commit_sha = p.merge_commit_sha
ORDER BY d.created_at DESC, d.deployment_id, p.repository, p.pr_number
LIMIT 10
