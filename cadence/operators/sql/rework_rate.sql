WITH releases AS (
  SELECT *, CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
  FROM deployments WHERE lower(rtrim(environment)) = 'production' AND lower(rtrim(status)) = 'success'
), fixes AS (
  SELECT r.repository, r.month, r.deployment_id, date_diff('minute', timezone('UTC', i.created_at), timezone('UTC', r.created_at)) AS minutes,
         row_number() OVER (PARTITION BY i.repository, i.issue_number ORDER BY r.created_at DESC, r.deployment_id) AS place
  FROM incidents i
  JOIN releases r ON r.repository = i.repository AND r.created_at > i.created_at AND r.created_at <= i.closed_at
  WHERE lower(rtrim(i.state)) = 'closed'
), fixed AS (
  SELECT repository, month, count(DISTINCT deployment_id) AS rework_releases, count(*) AS incidents_fixed, median(minutes) / 60 AS median_fix_hours
  FROM fixes WHERE place = 1 GROUP BY ALL
), made AS (
  SELECT repository, month, count(*) AS releases FROM releases GROUP BY ALL
)
SELECT m.repository, m.month, m.releases, coalesce(f.rework_releases, 0) AS rework_releases,
       100.0 * coalesce(f.rework_releases, 0) / m.releases AS rework_percent,
       coalesce(f.incidents_fixed, 0) AS incidents_fixed, f.median_fix_hours
FROM made m LEFT JOIN fixed f ON f.repository = m.repository AND f.month = m.month
