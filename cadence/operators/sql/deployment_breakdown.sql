WITH t AS (SELECT count(*) AS n FROM deployments)
SELECT 'repository' AS dimension, repository AS value, CAST(count(*) AS BIGINT) AS deployments,
       CAST(count(*) AS DOUBLE) / (SELECT n FROM t) AS share
FROM deployments GROUP BY repository
UNION ALL
SELECT 'environment', lower(rtrim(environment)), CAST(count(*) AS BIGINT), CAST(count(*) AS DOUBLE) / (SELECT n FROM t)
FROM deployments GROUP BY lower(rtrim(environment))
