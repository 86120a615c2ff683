WITH c AS (
  SELECT repository, date_diff('minute', timezone('UTC', created_at), timezone('UTC', closed_at)) AS m
  FROM incidents
  WHERE lower(rtrim(state)) = 'closed' AND closed_at IS NOT NULL
), g AS (
  SELECT repository, count(*) AS n, sum(m) AS s, min(m) AS lo, max(m) AS hi FROM c GROUP BY repository
), a AS (
  SELECT *, CAST(trunc(CAST(s AS DOUBLE) / n) AS BIGINT) AS avg_m FROM g
)
SELECT repository,
       CAST(n AS BIGINT) AS closed_incidents,
       avg_m AS avg_restore_minutes,
       CAST(round(CAST(avg_m AS DECIMAL(20, 0)) / 60, 2) AS DECIMAL(10, 2)) AS avg_restore_hours,
       CAST(lo AS BIGINT) AS min_restore_minutes,
       CAST(hi AS BIGINT) AS max_restore_minutes
FROM a
ORDER BY avg_restore_minutes DESC, repository
