WITH r AS (
  SELECT 'deployment' AS fact, repository, deployment_id AS record_id, created_at AS order_time FROM deployments
  UNION ALL SELECT 'pull_request', repository, CAST(pr_number AS VARCHAR), merged_at FROM pull_requests
  UNION ALL SELECT 'incident', repository, CAST(issue_number AS VARCHAR), created_at FROM incidents
), k AS (
  SELECT *, row_number() OVER (PARTITION BY fact, repository ORDER BY order_time DESC, record_id) AS rank FROM r
)
SELECT fact, CAST(rank AS INTEGER) AS rank, repository, record_id, order_time FROM k WHERE rank <= 50
