-- Rows older than 14 days before 2026-03-29 in each retained table.
SELECT 'predictions' AS table_name, TIMESTAMPTZ '2026-03-15 00:00:00+00' AS cutoff, count(*) AS rows_before,
       count(*) FILTER (WHERE prediction_time < TIMESTAMPTZ '2026-03-15 00:00:00+00') AS rows_old,
       count(*) FILTER (WHERE prediction_time IS NULL OR prediction_time >= TIMESTAMPTZ '2026-03-15 00:00:00+00') AS rows_after
FROM predictions
UNION ALL
SELECT 'system_metrics', TIMESTAMPTZ '2026-03-15 00:00:00+00', count(*),
       count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
       count(*) FILTER (WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00') FROM system_metrics
UNION ALL
SELECT 'request_log', TIMESTAMPTZ '2026-03-15 00:00:00+00', count(*),
       count(*) FILTER (WHERE ts < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
       count(*) FILTER (WHERE ts IS NULL OR ts >= TIMESTAMPTZ '2026-03-15 00:00:00+00') FROM request_log
