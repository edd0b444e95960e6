-- Registered models, newest first, first page of 100.
SELECT * FROM (SELECT row_number() OVER (ORDER BY created_at DESC, model_id ASC) AS position, model_id, name, version,
                      status, algorithm, created_at, count(*) OVER () AS total_count FROM models)
WHERE position <= 100
