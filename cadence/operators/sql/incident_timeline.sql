WITH b AS (
  SELECT min(CAST(timezone('UTC', created_at) AS DATE)) AS lo,
         greatest(max(CAST(timezone('UTC', created_at) AS DATE)), max(CAST(timezone('UTC', closed_at) AS DATE))) AS hi
  FROM incidents
), days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT days.date,
       CAST((SELECT count(*) FROM incidents WHERE CAST(timezone('UTC', created_at) AS DATE) = days.date) AS BIGINT) AS opened,
       CAST((SELECT count(*) FROM incidents WHERE CAST(timezone('UTC', closed_at) AS DATE) = days.date) AS BIGINT) AS closed,
       CAST((SELECT count(*) FROM incidents WHERE CAST(timezone('UTC', created_at) AS DATE) <= days.date)
          - (SELECT count(*) FROM incidents WHERE CAST(timezone('UTC', closed_at) AS DATE) <= days.date) AS BIGINT) AS open_at_end
FROM days
