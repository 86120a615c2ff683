WITH m AS (
  SELECT date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS m
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
), b AS (
  SELECT CASE WHEN m < 0 THEN 0 WHEN m >= 168 * 60 THEN 8 ELSE CAST(floor(m / (24 * 60.0)) AS INTEGER) + 1 END AS bucket FROM m
), k AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(0, 9))
SELECT k.bucket,
       CASE WHEN k.bucket = 0 THEN NULL ELSE CAST((k.bucket - 1) * 24 AS DOUBLE) END AS lower_hours,
       CASE WHEN k.bucket = 8 THEN NULL ELSE CAST(k.bucket * 24 AS DOUBLE) END AS upper_hours,
       CAST(count(b.bucket) AS BIGINT) AS pairs
FROM k LEFT JOIN b USING (bucket)
GROUP BY k.bucket
