-- First page of the log between 2026-03-10 and 2026-03-11, newest first.
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM predictions
           WHERE prediction_time BETWEEN TIMESTAMPTZ '2026-03-10 00:00:00+00' AND TIMESTAMPTZ '2026-03-11 00:00:00+00'),
     o AS (SELECT row_number() OVER (ORDER BY prediction_time DESC, prediction_id DESC) AS position, *,
                  count(*) OVER () AS total_count FROM p)
SELECT position, prediction_id, model_id, prediction_time, prediction, response_time_ms, total_count
FROM o WHERE position BETWEEN 1 AND 100
