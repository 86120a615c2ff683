WITH daily AS (
  SELECT CAST(timezone('UTC', created_at) AS DATE) AS date, count(*) AS n FROM deployments GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily
)
SELECT days.date, CAST(coalesce(daily.n, 0) AS BIGINT) AS deployments FROM days LEFT JOIN daily USING (date)
