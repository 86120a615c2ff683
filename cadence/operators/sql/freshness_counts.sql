SELECT 'deployments' AS "table", CAST(count(*) FILTER (WHERE collected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 MINUTE) AS BIGINT) AS recent_rows FROM deployments
UNION ALL
SELECT 'pull_requests', CAST(count(*) FILTER (WHERE collected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 MINUTE) AS BIGINT) FROM pull_requests
UNION ALL
SELECT 'incidents', CAST(count(*) FILTER (WHERE collected_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 5 MINUTE) AS BIGINT) FROM incidents
UNION ALL
SELECT 'deployment_metrics_daily', CAST(count(*) FILTER (WHERE calculated_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 1 MINUTE) AS BIGINT) FROM deployment_metrics_daily
