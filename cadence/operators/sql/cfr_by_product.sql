WITH i AS (
  SELECT repository, issue_number, created_at, lower(trim(product, E' \t\r\n ')) AS product FROM incidents
), g AS (SELECT product, count(*) AS n FROM i GROUP BY product),
hits AS (
  SELECT i.product, count(DISTINCT d.deployment_id) AS h
  FROM i JOIN deployments d ON i.repository = d.repository AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR
  GROUP BY i.product
), t AS (SELECT count(DISTINCT deployment_id) AS n FROM deployments)
SELECT g.product, CAST(g.n AS BIGINT) AS incidents, CAST(coalesce(hits.h, 0) AS BIGINT) AS deployments_hit,
       100.0 * coalesce(hits.h, 0) / (SELECT n FROM t) AS cfr_percent
FROM g LEFT JOIN hits ON g.product IS NOT DISTINCT FROM hits.product
