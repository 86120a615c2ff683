WITH releases AS (
  SELECT * FROM deployments WHERE lower(rtrim(environment)) = 'production' AND lower(rtrim(status)) = 'success'
), changes AS (
  SELECT * FROM pull_requests WHERE base_branch = 'main'
), merged AS (
  SELECT repository, merge_commit_sha, max(merged_at) AS merged_at FROM changes GROUP BY ALL
), first_release AS (
  SELECT repository, commit_sha, min(created_at) AS created_at FROM releases GROUP BY ALL
), cuts AS (
  SELECT r.repository, r.deployment_id, r.created_at, r.commit_sha, coalesce(m.merged_at, f.created_at) AS cut
  FROM releases r
  JOIN first_release f ON f.repository = r.repository AND f.commit_sha = r.commit_sha
  LEFT JOIN merged m ON m.repository = r.repository AND m.merge_commit_sha = r.commit_sha
), shipped AS (
  SELECT c.repository, c.pr_number, arg_min(r.deployment_id, (r.created_at, r.deployment_id)) AS deployment_id
  FROM changes c JOIN cuts r ON r.repository = c.repository AND r.cut >= c.merged_at
  GROUP BY ALL
)
SELECT c.repository, s.deployment_id, r.created_at AS released_at, r.commit_sha,
       list(c.pr_number ORDER BY c.merged_at, c.pr_number) AS pr_numbers, list(c.title ORDER BY c.merged_at, c.pr_number) AS titles,
       coalesce(list(DISTINCT c.author ORDER BY c.author) FILTER (WHERE c.author IS NOT NULL AND c.author <> 'unknown'), []) AS authors
FROM changes c
LEFT JOIN shipped s ON s.repository = c.repository AND s.pr_number = c.pr_number
LEFT JOIN releases r ON r.deployment_id = s.deployment_id
GROUP BY c.repository, s.deployment_id, r.created_at, r.commit_sha
