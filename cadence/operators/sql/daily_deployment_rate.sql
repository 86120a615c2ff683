SELECT repository, CAST(count(*) AS BIGINT) AS deployments,
       CAST(count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS BIGINT) AS active_days,
       CAST(count(*) AS DOUBLE) / count(DISTINCT CAST(timezone('UTC', created_at) AS DATE)) AS daily_rate
FROM deployments GROUP BY repository
