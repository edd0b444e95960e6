-- Latest CPU and memory per host and its health as of the last point.
WITH v AS (SELECT * FROM system_metrics WHERE value IS NOT NULL AND NOT isnan(value)),
     t AS (SELECT max(ts) AS as_of FROM system_metrics),
     last_cpu AS (SELECT component, value FROM (SELECT component, value, row_number() OVER (PARTITION BY component
                  ORDER BY ts DESC, point_id DESC) rn FROM v WHERE metric_name = 'cpu_usage_percent') WHERE rn = 1),
     last_mem AS (SELECT component, value FROM (SELECT component, value, row_number() OVER (PARTITION BY component
                  ORDER BY ts DESC, point_id DESC) rn FROM v WHERE metric_name = 'memory_usage_percent') WHERE rn = 1),
     seen AS (SELECT component, max(ts) AS last_seen FROM v GROUP BY component)
SELECT s.component, s.last_seen, c.value AS latest_cpu, m.value AS latest_memory,
       CASE WHEN s.last_seen < t.as_of - INTERVAL 5 MINUTE THEN 'no_data'
            WHEN c.value > 90 OR m.value > 90 THEN 'warning' ELSE 'healthy' END AS status
FROM seen s CROSS JOIN t LEFT JOIN last_cpu c USING (component) LEFT JOIN last_mem m USING (component)
