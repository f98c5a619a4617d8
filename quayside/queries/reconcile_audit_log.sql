-- Logged against stored rows, per table and batch id.
WITH messages AS (
  SELECT run_id, count(*) AS n_deliveries, min(received_at) AS first_received_at,
         try_strptime(left(log_text, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
         unnest(regexp_extract(log_text,
           '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} INFO batch_complete batch_id=([^\r\n]+)'
           || ' source_files=(\d{1,12}) source_rows=(\d{1,12}) written_rows=(\d{1,12})'
           || ' target=([A-Za-z_]\w*\.[A-Za-z_]\w*\.[A-Za-z_]\w*)$',
           ['batch_id', 'source_files', 'source_rows', 'written_rows', 'target_table']))
  FROM job_logs
  GROUP BY run_id, log_text
), logged AS (
  SELECT target_table, batch_id, count(*) AS n_loads, sum(written_rows::BIGINT)::BIGINT AS n_written
  FROM messages WHERE batch_id <> '' AND logged_at IS NOT NULL GROUP BY ALL
), held AS (
  SELECT target_table, _batch_id AS batch_id, count(DISTINCT _source_file) AS n_files, count(*) AS n_rows
  FROM bronze_rows GROUP BY ALL
)
SELECT target_table, batch_id, coalesce(n_loads, 0) AS logged_loads, coalesce(n_written, 0) AS logged_rows,
       coalesce(n_files, 0) AS stored_files, coalesce(n_rows, 0) AS stored_rows,
       CASE WHEN logged_loads = 0 THEN 'NOT_LOGGED'
            WHEN stored_rows = 0 THEN 'NOT_STORED'
            WHEN stored_rows < logged_rows THEN 'ROWS_MISSING'
            WHEN stored_rows > logged_rows THEN 'ROWS_EXTRA'
            WHEN logged_loads > 1 THEN 'LOADED_TWICE'
            ELSE 'MATCH' END AS verdict
FROM logged FULL JOIN held USING (target_table, batch_id)
