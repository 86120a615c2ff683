WITH m AS (
  SELECT p.repository,
         quantile_cont(date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)), 0.5) / 60.0 AS h
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
  GROUP BY p.repository
), r AS (SELECT DISTINCT repository FROM pull_requests)
SELECT r.repository, m.h AS median_lead_time_hours,
       CASE WHEN m.h IS NULL THEN 'No Data' WHEN m.h < 24 THEN 'Elite' WHEN m.h < 168 THEN 'High' WHEN m.h < 720 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN m.h IS NULL THEN 'No Data' WHEN m.h < 24 THEN 'Elite (<1 day)' WHEN m.h < 168 THEN 'High (1-7 days)'
            WHEN m.h < 720 THEN 'Medium (1 week-1 month)' ELSE 'Low (>1 month)' END AS label
FROM r LEFT JOIN m USING (repository)
