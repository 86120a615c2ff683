SELECT repository, CAST(count(*) AS BIGINT) AS closed_incidents,
       avg(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at))) / 60.0 AS mean_mttr_hours
FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL
GROUP BY repository
