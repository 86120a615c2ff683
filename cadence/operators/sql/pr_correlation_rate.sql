WITH j AS (
  SELECT count(DISTINCT (p.repository, p.pr_number)) AS t, count(DISTINCT d.deployment_id) AS m
  FROM pull_requests p LEFT JOIN deployments d ON d.commit_sha = p.merge_commit_sha
)
SELECT CAST(t AS BIGINT) AS total_prs, CAST(m AS BIGINT) AS prs_with_deployments, CAST(t - m AS BIGINT) AS undeployed_prs,
       CASE WHEN t = 0 THEN NULL ELSE CAST(CAST((20000 * m + t) // (2 * t) AS DECIMAL(18, 0)) / 100 AS DECIMAL(10, 2)) END AS correlation_rate
FROM j
