SELECT 'deployment' AS fact, repository, deployment_id AS record_id, created_at FROM deployments
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND repository IN ('meridian-works/core-platform', 'meridian-works/storefront-web')
  AND lower(trim(environment, E' \t\r\n ')) = 'production'
UNION ALL
SELECT 'pull_request', repository, CAST(pr_number AS VARCHAR), created_at FROM pull_requests
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND repository IN ('meridian-works/core-platform', 'meridian-works/storefront-web')
UNION ALL
SELECT 'incident', repository, CAST(issue_number AS VARCHAR), created_at FROM incidents
WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'
  AND repository IN ('meridian-works/core-platform', 'meridian-works/storefront-web')
  AND lower(trim(product, E' \t\r\n ')) = 'checkout'
