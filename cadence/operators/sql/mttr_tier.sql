WITH m AS (
  SELECT repository, quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS h
  FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL GROUP BY repository
), r AS (SELECT DISTINCT repository FROM incidents)
SELECT r.repository, m.h AS median_mttr_hours,
       CASE WHEN m.h IS NULL THEN 'No Data' WHEN m.h < 1 THEN 'Elite' WHEN m.h < 24 THEN 'High' WHEN m.h < 168 THEN 'Medium' ELSE 'Low' END AS tier,
       CASE WHEN m.h IS NULL THEN 'No Data' WHEN m.h < 1 THEN 'Elite (<1 hour)' WHEN m.h < 24 THEN 'High (1 hour-1 day)'
            WHEN m.h < 168 THEN 'Medium (1 day-1 week)' ELSE 'Low (>1 week)' END AS label
FROM r LEFT JOIN m USING (repository)
