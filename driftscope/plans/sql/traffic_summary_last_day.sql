-- Per-model traffic summary of the 24 hours before 2026-03-29.
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM predictions
           WHERE prediction_time > TIMESTAMPTZ '2026-03-28 00:00:00+00' AND prediction_time <= TIMESTAMPTZ '2026-03-29 00:00:00+00')
SELECT p.model_id, m.name AS model_name, m.version, TIMESTAMPTZ '2026-03-28 00:00:00+00' AS window_start,
       TIMESTAMPTZ '2026-03-29 00:00:00+00' AS window_end, count(*) AS request_count,
       avg(response_time_ms) FILTER (WHERE response_time_ms > 0) AS mean_latency_ms,
       (count(*) FILTER (WHERE drift_score > 0.05))::DOUBLE / nullif(count(drift_score), 0) AS drift_rate
FROM p LEFT JOIN models m USING (model_id) GROUP BY p.model_id, m.name, m.version
