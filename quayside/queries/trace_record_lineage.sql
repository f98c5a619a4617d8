-- Each record's deliveries, and the state of the file that delivered it last.
WITH records AS (
  SELECT target_table, record_id, count(*) AS n_rows, count(DISTINCT _source_file) AS n_files,
         count(DISTINCT _batch_id) AS n_batches,
         first(_source_file ORDER BY _ingested_at, _source_file) AS first_source_file,
         last(_source_file ORDER BY _ingested_at, _source_file) AS last_source_file,
         last(_batch_id ORDER BY _ingested_at, _source_file, _batch_id) AS last_batch_id,
         max(_ingested_at) AS last_loaded_at
  FROM bronze_rows WHERE record_id IS NOT NULL GROUP BY target_table, record_id
)
SELECT records.* EXCLUDE (last_loaded_at),
       CASE WHEN object_key IS NULL THEN 'GONE' WHEN last_modified > last_loaded_at THEN 'CHANGED'
            ELSE 'PRESENT' END AS source_state,
       uploader
FROM records LEFT JOIN landing_objects ON last_source_file = 's3a://rawzone/' || object_key
