SELECT * FROM deployments WHERE created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
