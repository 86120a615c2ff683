SELECT i.repository, i.issue_number, i.title, i.product, i.state, i.created_at, i.closed_at,
       CAST(CASE WHEN lower(rtrim(i.state)) = 'closed' AND i.closed_at IS NOT NULL
                 THEN date_diff('minute', timezone('UTC', i.created_at), timezone('UTC', i.closed_at)) END AS BIGINT) AS restore_minutes,
       CAST((SELECT count(*) FROM deployments d WHERE d.repository = i.repository
              AND i.created_at BETWEEN d.created_at AND d.created_at + INTERVAL 24 HOUR) AS BIGINT) AS deployments_in_window
FROM incidents i
