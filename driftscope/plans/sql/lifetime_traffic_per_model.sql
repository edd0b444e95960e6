-- Lifetime traffic per model over distinct prediction_ids.
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM predictions)
SELECT model_id, count(*) AS total_requests,
       count(*) FILTER (WHERE coalesce(try_cast(prediction AS DOUBLE), try_cast(trim(prediction, '"') AS DOUBLE)) IS NOT NULL) AS total_predictions,
       avg(response_time_ms) FILTER (WHERE NOT isnan(response_time_ms)) AS mean_latency_ms,
       count(*) FILTER (WHERE drift_score > 0.05) AS drift_count,
       min(prediction_time) AS first_seen, max(prediction_time) AS last_seen
FROM p GROUP BY model_id
