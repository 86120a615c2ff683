WITH owner_lists AS (
  SELECT name AS repository, CASE WHEN r.team IS NULL THEN [CAST(NULL AS VARCHAR)] ELSE string_split(r.team, ', ') END AS names
  FROM repositories r
), owners AS (
  SELECT DISTINCT repository, unnest(names) AS team FROM owner_lists
), f AS (
  SELECT d.deployment_id, d.repository, d.created_at,
         EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                 AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS hit
  FROM deployments d
), dep AS (
  SELECT o.team, count(DISTINCT f.deployment_id) AS n,
         count(DISTINCT CAST(timezone('UTC', f.created_at) AS DATE)) AS days,
         count(DISTINCT f.deployment_id) FILTER (WHERE f.hit) AS h
  FROM f LEFT JOIN owners o USING (repository) GROUP BY o.team
), lead AS (
  SELECT o.team, quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
  LEFT JOIN owners o ON o.repository = p.repository GROUP BY o.team
), mttr AS (
  SELECT o.team, quantile_cont(date_diff('minute', timezone('UTC', i.created_at), timezone('UTC', i.closed_at)), 0.5) / 60.0 AS h
  FROM incidents i LEFT JOIN owners o USING (repository)
  WHERE lower(rtrim(i.state)) = 'closed' AND i.closed_at IS NOT NULL GROUP BY o.team
), teams AS (SELECT team FROM dep UNION SELECT team FROM lead UNION SELECT team FROM mttr)
SELECT teams.team, CAST(coalesce(dep.n, 0) AS BIGINT) AS deployments,
       CAST(dep.n AS DOUBLE) / dep.days AS daily_rate,
       CASE WHEN dep.n IS NULL THEN 'No Data' WHEN CAST(dep.n AS DOUBLE) / dep.days > 1 THEN 'Elite'
            WHEN CAST(dep.n AS DOUBLE) / dep.days >= 1.0 / 30 THEN 'High' WHEN CAST(dep.n AS DOUBLE) / dep.days >= 1.0 / 180 THEN 'Medium' ELSE 'Low' END AS frequency_tier,
       lead.h AS median_lead_time_hours,
       CASE WHEN lead.h IS NULL THEN 'No Data' WHEN lead.h < 24 THEN 'Elite' WHEN lead.h < 168 THEN 'High' WHEN lead.h < 720 THEN 'Medium' ELSE 'Low' END AS lead_time_tier,
       100.0 * dep.h / dep.n AS cfr_percent,
       CASE WHEN dep.n IS NULL THEN 'No Data' WHEN 100.0 * dep.h / dep.n <= 5 THEN 'Elite' WHEN 100.0 * dep.h / dep.n <= 10 THEN 'High'
            WHEN 100.0 * dep.h / dep.n <= 15 THEN 'Medium' ELSE 'Low' END AS cfr_tier,
       mttr.h AS median_mttr_hours,
       CASE WHEN mttr.h IS NULL THEN 'No Data' WHEN mttr.h < 1 THEN 'Elite' WHEN mttr.h < 24 THEN 'High' WHEN mttr.h < 168 THEN 'Medium' ELSE 'Low' END AS mttr_tier
FROM teams LEFT JOIN dep ON teams.team IS NOT DISTINCT FROM dep.team
LEFT JOIN lead ON teams.team IS NOT DISTINCT FROM lead.team
LEFT JOIN mttr ON teams.team IS NOT DISTINCT FROM mttr.team
