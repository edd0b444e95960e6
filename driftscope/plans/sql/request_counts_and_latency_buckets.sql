-- Requests by method, normalised endpoint and status with cumulative latency buckets.
WITH r AS (
  SELECT method, status_code, duration_ms,
         lower(CASE WHEN length(split_part(endpoint, '?', 1)) > 1 AND ends_with(split_part(endpoint, '?', 1), '/')
                    THEN left(split_part(endpoint, '?', 1), length(split_part(endpoint, '?', 1)) - 1)
                    ELSE split_part(endpoint, '?', 1) END) AS endpoint
  FROM request_log)
SELECT method, endpoint, status_code, count(*) AS request_count, sum(duration_ms) AS duration_sum_ms,
       [count(*) FILTER (WHERE duration_ms <= 5), count(*) FILTER (WHERE duration_ms <= 10),
        count(*) FILTER (WHERE duration_ms <= 25), count(*) FILTER (WHERE duration_ms <= 50),
        count(*) FILTER (WHERE duration_ms <= 75), count(*) FILTER (WHERE duration_ms <= 100),
        count(*) FILTER (WHERE duration_ms <= 250), count(*) FILTER (WHERE duration_ms <= 500),
        count(*) FILTER (WHERE duration_ms <= 750), count(*) FILTER (WHERE duration_ms <= 1000),
        count(*) FILTER (WHERE duration_ms <= 2500), count(*) FILTER (WHERE duration_ms <= 5000),
        count(*) FILTER (WHERE duration_ms <= 7500), count(*) FILTER (WHERE duration_ms <= 10000),
        count(*)] AS bucket_counts
FROM r GROUP BY method, endpoint, status_code
