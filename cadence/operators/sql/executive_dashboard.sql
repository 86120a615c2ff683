WITH d AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day FROM deployments
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-09-01' AND DATE '2026-11-30' AND lower(trim(environment, E' \t\r\n')) = 'production'
), p AS (
  SELECT * FROM pull_requests WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-09-01' AND DATE '2026-11-30'
), i AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS day FROM incidents
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-09-01' AND DATE '2026-11-30'
    AND lower(trim(product, E' \t\r\n')) IN ('checkout', 'payments api')
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2026-09-01', DATE '2026-11-30', INTERVAL 1 DAY)) AS DATE) AS day
), periods AS (
  SELECT 'total' AS period, min(day) AS lo, max(day) AS hi, count(*) AS days FROM days
  UNION ALL
  SELECT CAST(CAST(date_trunc('week', day) AS DATE) AS VARCHAR), min(day), max(day), count(*) FROM days GROUP BY 1
), dep AS (
  SELECT period, count(*) AS n, count(DISTINCT day) AS active,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM i WHERE i.repository = d.repository
                          AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR)) AS hit
  FROM periods JOIN d ON d.day BETWEEN lo AND hi GROUP BY period
), lead AS (
  SELECT period, quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM p JOIN d ON d.commit_sha = p.merge_commit_sha JOIN periods ON d.day BETWEEN lo AND hi GROUP BY period
), mttr AS (
  SELECT period, quantile_cont(date_diff('minute', timezone('UTC', i.created_at), timezone('UTC', i.closed_at)), 0.5) / 60.0 AS h
  FROM i JOIN periods ON i.day BETWEEN lo AND hi WHERE lower(rtrim(i.state)) = 'closed' AND closed_at IS NOT NULL GROUP BY period
), m AS (
  SELECT q.period, coalesce(n, 0) AS deployments, CAST(n AS DOUBLE) / active AS daily_rate, CAST(n AS DOUBLE) / q.days AS per_day,
         lead.h AS lead_h, 100.0 * hit / n AS cfr, mttr.h AS mttr_h
  FROM periods q LEFT JOIN dep USING (period) LEFT JOIN lead USING (period) LEFT JOIN mttr USING (period)
)
SELECT period, deployments, daily_rate,
       CASE WHEN per_day IS NULL THEN 'No Data' WHEN per_day > 1 THEN 'Elite' WHEN per_day >= 1.0 / 30 THEN 'High' WHEN per_day >= 1.0 / 180 THEN 'Medium' ELSE 'Low' END AS frequency_tier,
       lead_h AS median_lead_time_hours,
       CASE WHEN lead_h IS NULL THEN 'No Data' WHEN lead_h < 24 THEN 'Elite' WHEN lead_h < 168 THEN 'High' WHEN lead_h < 720 THEN 'Medium' ELSE 'Low' END AS lead_time_tier,
       cfr AS cfr_percent,
       CASE WHEN cfr IS NULL THEN 'No Data' WHEN cfr <= 5 THEN 'Elite' WHEN cfr <= 10 THEN 'High' WHEN cfr <= 15 THEN 'Medium' ELSE 'Low' END AS cfr_tier,
       mttr_h AS median_mttr_hours,
       CASE WHEN mttr_h IS NULL THEN 'No Data' WHEN mttr_h < 1 THEN 'Elite' WHEN mttr_h < 24 THEN 'High' WHEN mttr_h < 168 THEN 'Medium' ELSE 'Low' END AS mttr_tier
FROM m
