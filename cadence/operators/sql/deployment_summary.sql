WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE upper(status) = 'SUCCESS') AS s,
         count(*) FILTER (WHERE upper(status) = 'FAILURE') AS f
  FROM deployments
)
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS value, CAST(n AS BIGINT) AS count FROM t
UNION ALL SELECT 'successful', NULL, CAST(s AS BIGINT) FROM t WHERE n > 0
UNION ALL SELECT 'failed', NULL, CAST(f AS BIGINT) FROM t WHERE n > 0
UNION ALL SELECT 'repository', repository, CAST(count(*) AS BIGINT) FROM deployments GROUP BY repository
UNION ALL SELECT 'status', status, CAST(count(*) AS BIGINT) FROM deployments GROUP BY status
