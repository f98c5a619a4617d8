-- Daily load totals per table, with each audit line counted once per run.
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
)
SELECT target_table, logged_at::DATE AS load_day, count(*) AS n_loads, sum(source_files::BIGINT)::BIGINT AS source_files,
       sum(written_rows::BIGINT)::BIGINT AS written_rows, timezone('UTC', max(logged_at)) AS last_logged_at
FROM messages
WHERE batch_id <> '' AND logged_at IS NOT NULL
GROUP BY target_table, load_day
