-- Files whose rows reached one table in more than one append.
WITH appends AS (
  SELECT target_table, _source_file, _ingested_at, _batch_id, count(*) AS n FROM bronze_rows GROUP BY ALL
)
SELECT target_table, _source_file, count(*) AS n_appends, count(DISTINCT _batch_id) AS n_batches,
       first(_batch_id ORDER BY _ingested_at, _batch_id) AS first_batch_id, sum(n)::BIGINT AS n_rows,
       (sum(n) - first(n ORDER BY _ingested_at, _batch_id))::BIGINT AS surplus_rows
FROM appends
GROUP BY target_table, _source_file
HAVING count(*) > 1
