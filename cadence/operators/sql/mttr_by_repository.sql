WITH c AS (
  SELECT repository, count(*) AS n,
         quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS med,
         avg(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at))) / 60.0 AS mean
  FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL GROUP BY repository
), a AS (SELECT repository, count(*) AS n FROM incidents GROUP BY repository)
SELECT a.repository, CAST(a.n AS BIGINT) AS incidents, CAST(coalesce(c.n, 0) AS BIGINT) AS closed_incidents,
       c.med AS median_mttr_hours, c.mean AS mean_mttr_hours,
       CASE WHEN c.med IS NULL THEN 'No Data' WHEN c.med < 1 THEN 'Elite' WHEN c.med < 24 THEN 'High' WHEN c.med < 168 THEN 'Medium' ELSE 'Low' END AS tier
FROM a LEFT JOIN c USING (repository)
ORDER BY median_mttr_hours DESC NULLS LAST, a.repository
