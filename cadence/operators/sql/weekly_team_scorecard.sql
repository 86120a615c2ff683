WITH owner_lists AS (
  SELECT name AS repository, list_distinct(list_filter(string_split(team, ', '), lambda x: trim(x) <> '')) AS names FROM repositories
), owners AS (
  SELECT DISTINCT repository, unnest(CASE WHEN coalesce(len(names), 0) = 0 THEN [CAST(NULL AS VARCHAR)] ELSE names END) AS team FROM owner_lists
), dep AS (
  SELECT o.team, CAST(date_trunc('week', timezone('UTC', d.created_at)) AS DATE) AS week, count(*) AS n,
         count(DISTINCT CAST(timezone('UTC', d.created_at) AS DATE)) AS days,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM incidents i WHERE i.repository = d.repository
                          AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR)) AS hit
  FROM deployments d LEFT JOIN owners o USING (repository) GROUP BY ALL
), lead AS (
  SELECT o.team, CAST(date_trunc('week', timezone('UTC', d.created_at)) AS DATE) AS week,
         quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
  LEFT JOIN owners o ON o.repository = p.repository GROUP BY ALL
), mttr AS (
  SELECT o.team, CAST(date_trunc('week', timezone('UTC', i.created_at)) AS DATE) AS week,
         quantile_cont(CASE WHEN lower(rtrim(i.state)) = 'closed' THEN date_diff('minute', timezone('UTC', i.created_at), timezone('UTC', i.closed_at)) END, 0.5) / 60.0 AS h
  FROM incidents i LEFT JOIN owners o USING (repository) GROUP BY ALL
), active AS (SELECT team, week FROM dep UNION SELECT team, week FROM lead UNION SELECT team, week FROM mttr
), weeks AS (
  SELECT team, CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active WHERE week IS NOT NULL GROUP BY team
)
SELECT w.team, w.week, coalesce(dep.n, 0) AS deployments, CAST(dep.n AS DOUBLE) / dep.days AS daily_rate, lead.h AS median_lead_time_hours,
       100.0 * dep.hit / dep.n AS cfr_percent, mttr.h AS median_mttr_hours
FROM weeks w
LEFT JOIN dep ON w.team IS NOT DISTINCT FROM dep.team AND w.week = dep.week
LEFT JOIN lead ON w.team IS NOT DISTINCT FROM lead.team AND w.week = lead.week
LEFT JOIN mttr ON w.team IS NOT DISTINCT FROM mttr.team AND w.week = mttr.week
