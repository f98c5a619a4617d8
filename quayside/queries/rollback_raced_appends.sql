-- Per batch, the rows of its first append and of all later ones.
SELECT target_table, _batch_id, min(_ingested_at) AS _ingested_at,
       count(DISTINCT _source_file) FILTER (is_kept) AS kept_files, count(*) FILTER (is_kept) AS kept_rows,
       count(*) FILTER (NOT is_kept) AS removed_rows
FROM (SELECT *, _ingested_at = min(_ingested_at) OVER (PARTITION BY target_table, _batch_id) AS is_kept FROM bronze_rows)
GROUP BY target_table, _batch_id
