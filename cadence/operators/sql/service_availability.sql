WITH down AS (
  SELECT repository, epoch_us(created_at) AS a, epoch_us(closed_at) AS b,
         max(epoch_us(closed_at)) OVER (PARTITION BY repository ORDER BY created_at, issue_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS until,
         created_at, issue_number
  FROM incidents WHERE lower(rtrim(state)) = 'closed' AND closed_at > created_at
), numbered AS (
  SELECT *, sum(CASE WHEN until IS NULL OR a > until THEN 1 ELSE 0 END) OVER (PARTITION BY repository ORDER BY created_at, issue_number) AS outage FROM down
), found AS (
  SELECT repository, min(a) AS a, max(b) AS b FROM numbered GROUP BY repository, outage
), span AS (
  SELECT date_trunc('month', make_timestamp(min(a))) AS lo, date_trunc('month', make_timestamp(max(b))) AS hi FROM found
), months AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS m FROM span
), grid AS (
  SELECT repository, m, epoch_us(m) AS lo, epoch_us(m + INTERVAL 1 MONTH) AS hi FROM (SELECT DISTINCT repository FROM found) CROSS JOIN months
)
SELECT g.repository, CAST(g.m AS DATE) AS month, count(*) FILTER (WHERE f.a >= g.lo AND f.a < g.hi) AS outages,
       coalesce(sum(greatest(least(f.b, g.hi) - greatest(f.a, g.lo), 0)), 0) / 3.6e9 AS downtime_hours,
       max(CASE WHEN f.a >= g.lo AND f.a < g.hi THEN (f.b - f.a) / 3.6e9 END) AS longest_outage_hours,
       100 * (1 - coalesce(sum(greatest(least(f.b, g.hi) - greatest(f.a, g.lo), 0)), 0) / (g.hi - g.lo)) AS availability_percent
FROM grid g JOIN found f ON f.repository = g.repository
GROUP BY g.repository, g.m, g.lo, g.hi
