-- Latest value of each registered feature per entity at 2026-03-29, served within one day.
WITH r AS (SELECT v.*, row_number() OVER (PARTITION BY entity_id, v.feature_name
                                          ORDER BY event_ts DESC, written_at DESC, value_id DESC) AS rn
           FROM feature_values v JOIN feature_definitions d ON v.feature_name = d.feature_name
           WHERE event_ts <= TIMESTAMPTZ '2026-03-29 00:00:00+00')
SELECT entity_id, feature_name, value, event_ts FROM r
WHERE rn = 1 AND event_ts > TIMESTAMPTZ '2026-03-28 00:00:00+00'
