-- Each batch's size against the median of the twenty before it.
WITH batches AS (
  SELECT target_table, _batch_id, count(*) AS n_rows, min(_ingested_at) AS loaded_at FROM bronze_rows GROUP BY ALL
), compared AS (
  SELECT target_table, _batch_id, n_rows, if(count(*) OVER earlier >= 5, median(n_rows) OVER earlier, NULL) AS usual_rows
  FROM batches
  WINDOW earlier AS (PARTITION BY target_table ORDER BY loaded_at, _batch_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN usual_rows IS NULL THEN 'NO_HISTORY' WHEN n_rows > 5 * usual_rows THEN 'LARGE'
               WHEN 5 * n_rows < usual_rows THEN 'SMALL' ELSE 'USUAL' END AS verdict
FROM compared
