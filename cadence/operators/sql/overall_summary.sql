SELECT 'total_deployments' AS metric, CAST(count(*) AS BIGINT) AS count FROM deployments
UNION ALL SELECT 'total_prs', CAST(count(*) AS BIGINT) FROM pull_requests
UNION ALL SELECT 'total_incidents', CAST(count(*) AS BIGINT) FROM incidents
UNION ALL SELECT 'prs_with_deployments', CAST(count(DISTINCT (p.repository, p.pr_number)) AS BIGINT)
  FROM pull_requests p WHERE EXISTS (SELECT 1 FROM deployments d WHERE d.commit_sha = p.merge_commit_sha)
UNION ALL SELECT 'deployments_with_incidents', CAST(count(DISTINCT d.deployment_id) AS BIGINT)
  FROM deployments d WHERE EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
    AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR)
