SELECT p.pr_number, p.repository, p.title AS pr_title, p.author, p.created_at AS pr_created_at, p.merged_at AS pr_merged_at,
       p.first_commit_date, p.merge_commit_sha, p.base_branch,
       d.deployment_id, d.environment, d.created_at AS deployed_at, d.status AS deployment_status,
       CAST(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS BIGINT) AS lead_time_minutes,
       CAST(round(CAST(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS DECIMAL(20, 0)) / 60, 2) AS DECIMAL(10, 2)) AS lead_time_hours,
       CAST(date_diff('minute', timezone('UTC', p.created_at), timezone('UTC', d.created_at)) AS BIGINT) AS lead_time_from_pr_minutes
FROM pull_requests p
LEFT JOIN deployments d ON d.commit_sha = p.merge_commit_sha
