-- Aggregates of each point's series over [ts - 300 s, ts] of valid values.
WITH v AS (SELECT point_id, metric_name, component, ts,
                  CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE value END AS value FROM system_metrics)
SELECT a.point_id, a.metric_name, a.component, a.ts,
       avg(b.value) AS avg, sum(b.value) AS sum, min(b.value) AS min, max(b.value) AS max,
       CASE WHEN count(b.value) > 0 THEN count(b.value) END AS count
FROM v a LEFT JOIN v b ON a.metric_name = b.metric_name AND a.component = b.component
  AND b.ts BETWEEN a.ts - INTERVAL 300 SECOND AND a.ts
GROUP BY a.point_id, a.metric_name, a.component, a.ts
