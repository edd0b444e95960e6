-- Fully repeated rows of the scoring log per model (all columns compared, nulls equal).
SELECT model_id, count(*) AS total_rows,
       count(*) - count(DISTINCT (prediction_id, request_id, model_id, entity_id, prediction_time, ingested_at,
                                  input_data, prediction, prediction_probability, actual_value,
                                  response_time_ms, drift_score)) AS duplicate_rows,
       100.0 * (count(*) - count(DISTINCT (prediction_id, request_id, model_id, entity_id, prediction_time, ingested_at,
                                           input_data, prediction, prediction_probability, actual_value,
                                           response_time_ms, drift_score))) / count(*) AS duplicate_percent
FROM predictions GROUP BY model_id
