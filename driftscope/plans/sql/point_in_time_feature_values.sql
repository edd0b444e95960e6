-- Each spine request with every registered feature's latest value at or before it, within 30 days.
WITH v AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY entity_id, v.feature_name, event_ts
                                                         ORDER BY written_at DESC, value_id DESC) rn
                          FROM feature_values v JOIN feature_definitions d ON v.feature_name = d.feature_name) WHERE rn = 1),
     req AS (SELECT s.spine_id, s.entity_id, s.as_of, d.feature_name FROM entity_spine s CROSS JOIN feature_definitions d),
     m AS (SELECT req.spine_id, req.entity_id, req.as_of, req.feature_name, v.value, v.event_ts
           FROM req ASOF LEFT JOIN v ON req.entity_id = v.entity_id AND req.feature_name = v.feature_name
                                     AND req.as_of >= v.event_ts)
SELECT spine_id, entity_id, as_of, feature_name,
       CASE WHEN event_ts >= as_of - INTERVAL 30 DAY THEN value END AS value,
       CASE WHEN event_ts >= as_of - INTERVAL 30 DAY THEN event_ts END AS event_ts
FROM m
