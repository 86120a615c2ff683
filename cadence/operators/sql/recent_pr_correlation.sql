SELECT CAST(count(DISTINCT (p.repository, p.pr_number)) AS BIGINT) AS pr_count,
       CAST(count(DISTINCT d.deployment_id) AS BIGINT) AS deployment_count,
       CAST(count(DISTINCT p.merge_commit_sha) AS BIGINT) AS unique_commits
FROM pull_requests p
LEFT JOIN deployments d ON d.commit_sha = p.merge_commit_sha
WHERE p.collected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 HOUR
