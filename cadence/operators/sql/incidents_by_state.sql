SELECT lower(rtrim(state)) AS state, CAST(count(*) AS BIGINT) AS count FROM incidents GROUP BY 1
