SELECT repository, CAST(count(*) AS BIGINT) AS closed_incidents,
       quantile_cont(date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)), 0.5) / 60.0 AS median_mttr_hours
FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL
GROUP BY repository
