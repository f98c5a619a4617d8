-- Clean, corrupt and blank rows per batch.
WITH judged AS (
  SELECT *, CASE
    WHEN _corrupt_record IS NOT NULL THEN 'CORRUPT'
    WHEN coalesce(record_id, revision) IS NULL AND coalesce(updated_at, unit_code, status, title) IS NULL
      AND amount IS NULL AND topics IS NULL AND place IS NULL THEN 'BLANK' END AS reason
  FROM bronze_rows
)
SELECT target_table, _batch_id, count(*) FILTER (reason IS NULL) AS clean_rows,
       count(*) FILTER (reason = 'CORRUPT') AS corrupt_rows, count(*) FILTER (reason = 'BLANK') AS blank_rows,
       count(DISTINCT _source_file) FILTER (reason IS NOT NULL) AS bad_files
FROM judged
GROUP BY target_table, _batch_id
