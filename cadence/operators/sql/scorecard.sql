WITH repos AS (
  SELECT repository FROM deployments UNION SELECT repository FROM pull_requests UNION SELECT repository FROM incidents
), rate AS (
  SELECT repository, CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS daily_rate
  FROM deployments GROUP BY repository
), freq AS (
  SELECT repository, count(*) / 120.0 AS r FROM deployments
  WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-08-03' AND DATE '2026-11-30' GROUP BY repository
), lead AS (
  SELECT p.repository, quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha GROUP BY p.repository
), cfr AS (
  SELECT d.repository, 100.0 * count(*) FILTER (WHERE EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
           AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR)) / count(*) AS p
  FROM deployments d GROUP BY d.repository
), mttr AS (
  SELECT repository, quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS h
  FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL GROUP BY repository
)
SELECT repos.repository, rate.daily_rate,
       CASE WHEN freq.r IS NULL THEN 'No Data' WHEN freq.r > 1 THEN 'Elite' WHEN freq.r >= 1.0 / 30 THEN 'High' WHEN freq.r >= 1.0 / 180 THEN 'Medium' ELSE 'Low' END AS frequency_tier,
       lead.h AS median_lead_time_hours,
       CASE WHEN lead.h IS NULL THEN 'No Data' WHEN lead.h < 24 THEN 'Elite' WHEN lead.h < 168 THEN 'High' WHEN lead.h < 720 THEN 'Medium' ELSE 'Low' END AS lead_time_tier,
       cfr.p AS cfr_percent,
       CASE WHEN cfr.p IS NULL THEN 'No Data' WHEN cfr.p <= 5 THEN 'Elite' WHEN cfr.p <= 10 THEN 'High' WHEN cfr.p <= 15 THEN 'Medium' ELSE 'Low' END AS cfr_tier,
       mttr.h AS median_mttr_hours,
       CASE WHEN mttr.h IS NULL THEN 'No Data' WHEN mttr.h < 1 THEN 'Elite' WHEN mttr.h < 24 THEN 'High' WHEN mttr.h < 168 THEN 'Medium' ELSE 'Low' END AS mttr_tier
FROM repos LEFT JOIN rate USING (repository) LEFT JOIN freq USING (repository) LEFT JOIN lead USING (repository)
LEFT JOIN cfr USING (repository) LEFT JOIN mttr USING (repository)
