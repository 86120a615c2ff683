WITH f AS (
  SELECT d.deployment_id, d.created_at, CAST(date_trunc('week', timezone('UTC', d.created_at)) AS DATE) AS week,
         EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
), dep AS (
  SELECT week, count(*) AS n, count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS days, count(*) FILTER (WHERE hit) AS h
  FROM f GROUP BY week
), lead AS (
  SELECT CAST(date_trunc('week', timezone('UTC', d.created_at)) AS DATE) AS week,
         quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha GROUP BY 1
), mttr AS (
  SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week,
         quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS h
  FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL GROUP BY 1
), act AS (
  SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS w FROM deployments
  UNION ALL SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) FROM incidents
), weeks AS (
  SELECT CAST(unnest(generate_series(min(w), max(w), INTERVAL 7 DAY)) AS DATE) AS week FROM act
)
SELECT weeks.week, CAST(coalesce(dep.n, 0) AS BIGINT) AS deployments,
       CAST(dep.n AS DOUBLE) / dep.days AS daily_rate,
       lead.h AS median_lead_time_hours,
       100.0 * dep.h / dep.n AS cfr_percent,
       mttr.h AS median_mttr_hours
FROM weeks LEFT JOIN dep USING (week) LEFT JOIN lead USING (week) LEFT JOIN mttr USING (week)
