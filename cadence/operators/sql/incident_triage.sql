WITH releases AS (
  SELECT * FROM deployments WHERE lower(rtrim(environment)) = 'production' AND lower(rtrim(status)) = 'success'
), suspects AS (
  SELECT i.repository, i.issue_number, i.created_at AS opened_at, r.deployment_id, r.created_at AS deployed_at, r.commit_sha, r.creator,
         row_number() OVER (PARTITION BY i.repository, i.issue_number ORDER BY r.created_at DESC NULLS LAST, r.deployment_id) AS place
  FROM incidents i
  LEFT JOIN releases r
    ON r.repository = i.repository AND r.created_at <= i.created_at AND i.created_at <= r.created_at + INTERVAL 24 HOUR
), earlier AS (
  SELECT s.repository, s.issue_number, r.commit_sha AS rollback_sha,
         row_number() OVER (PARTITION BY s.repository, s.issue_number ORDER BY r.created_at DESC, r.deployment_id) AS place
  FROM suspects s
  JOIN releases r ON r.repository = s.repository AND r.created_at < s.deployed_at AND r.commit_sha <> s.commit_sha
  WHERE s.place = 1
), shipped AS (
  SELECT s.repository, s.issue_number, list(DISTINCT p.pr_number ORDER BY p.pr_number) AS pr_numbers
  FROM suspects s
  JOIN pull_requests p ON p.repository = s.repository AND p.merge_commit_sha = s.commit_sha
  WHERE s.place = 1
  GROUP BY ALL
)
SELECT s.repository, s.issue_number, s.opened_at, s.deployment_id, s.deployed_at, s.commit_sha, s.creator AS deployer,
       CAST(date_diff('minute', timezone('UTC', s.deployed_at), timezone('UTC', s.opened_at)) AS BIGINT) AS minutes_after_deployment,
       CASE WHEN s.deployment_id IS NOT NULL THEN coalesce(p.pr_numbers, []) END AS pr_numbers, e.rollback_sha
FROM suspects s
LEFT JOIN earlier e ON e.repository = s.repository AND e.issue_number = s.issue_number AND e.place = 1
LEFT JOIN shipped p ON p.repository = s.repository AND p.issue_number = s.issue_number
WHERE s.place = 1
