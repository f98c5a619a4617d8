-- What each table took in per day, and its size at the day's end.
SELECT *, corrupt_rows / n_rows AS corrupt_share,
       (sum(n_rows) OVER (PARTITION BY target_table ORDER BY load_day))::BIGINT AS table_rows
FROM (
  SELECT target_table, timezone('UTC', _ingested_at)::DATE AS load_day, count(DISTINCT _batch_id) AS n_batches,
         count(DISTINCT _source_file) AS n_files, count(*) AS n_rows, count(_manifest_key) AS manifest_rows,
         count(_corrupt_record) AS corrupt_rows
  FROM bronze_rows GROUP BY target_table, load_day
)
