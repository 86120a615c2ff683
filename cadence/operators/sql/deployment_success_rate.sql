SELECT repository, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('failure', 'error')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) = 'success') AS DOUBLE) / count(*) AS success_rate,
       CAST(count(*) FILTER (WHERE lower(rtrim(status)) IN ('failure', 'error')) AS DOUBLE) / count(*) AS failure_rate
FROM deployments GROUP BY repository
