SELECT p.repository, p.pr_number, p.created_at AS pr_created, d.deployment_id, d.created_at AS deployed,
       CAST(date_diff('minute', timezone('UTC', p.created_at), timezone('UTC', d.created_at)) AS BIGINT) AS lead_time_minutes
FROM pull_requests p
JOIN deployments d ON d.commit_sha = p.merge_commit_sha
WHERE lower(rtrim(d.environment)) = 'production'
ORDER BY deployed DESC, d.deployment_id, p.repository, p.pr_number
