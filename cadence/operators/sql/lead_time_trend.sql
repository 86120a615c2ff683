SELECT CAST(date_trunc('week', timezone('UTC', d.created_at)) AS DATE) AS week, CAST(count(*) AS BIGINT) AS pairs,
       quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS median_lead_time_hours
FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
GROUP BY 1
