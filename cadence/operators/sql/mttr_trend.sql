SELECT CAST(date_trunc('week', timezone('UTC', created_at)) AS DATE) AS week, CAST(count(*) AS BIGINT) AS closed_incidents,
       quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS median_mttr_hours,
       avg(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at))) / 60.0 AS mean_mttr_hours
FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL
GROUP BY 1
