-- Calendar parts of each distinct prediction's UTC time (Monday = 0).
SELECT DISTINCT prediction_id, year(prediction_time) AS prediction_time_year,
       month(prediction_time) AS prediction_time_month, day(prediction_time) AS prediction_time_day,
       isodow(prediction_time) - 1 AS prediction_time_dayofweek, hour(prediction_time) AS prediction_time_hour,
       CASE WHEN isodow(prediction_time) >= 6 THEN 1 ELSE 0 END AS prediction_time_is_weekend
FROM predictions
