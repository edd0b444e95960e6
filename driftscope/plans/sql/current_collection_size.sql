-- Current embedding collection per model after applying the change log.
WITH c AS (SELECT *, op = 'delete' AS is_del,
                  op = 'delete' OR (op = 'upsert' AND embedding IS NOT NULL AND len(embedding) = 32
                                    AND list_sum(list_transform(embedding, lambda x: x::DOUBLE * x)) > 0) AS valid
           FROM vectors),
     d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vector_id ORDER BY inserted_at DESC, is_del DESC) rn
                          FROM c WHERE valid) WHERE rn = 1),
     live AS (SELECT * FROM d WHERE op = 'upsert'),
     names AS (SELECT model_name FROM d UNION SELECT model_name FROM c WHERE NOT valid)
SELECT n.model_name,
       (SELECT count(*) FROM live l WHERE l.model_name = n.model_name) AS vector_count,
       (SELECT max(len(embedding)) FROM live l WHERE l.model_name = n.model_name) AS dimension,
       coalesce((SELECT list_sort(list(DISTINCT l.metadata['category'])) FROM live l
                 WHERE l.model_name = n.model_name AND l.metadata['category'] IS NOT NULL), []) AS categories,
       (SELECT max(inserted_at) FROM live l WHERE l.model_name = n.model_name) AS last_inserted_at,
       (SELECT count(DISTINCT vector_id) FROM d WHERE d.model_name = n.model_name AND op = 'delete') AS deleted_count,
       (SELECT count(*) FROM c WHERE c.model_name = n.model_name AND NOT valid) AS quarantined_count
FROM names n
