-- Exact percentiles of the time from landing to first load, per feed.
WITH files AS (
  SELECT f.target_table, f.manifest_prefix, o.object_key, o.size_bytes, o.last_modified,
         's3a://rawzone/' || o.object_key AS _source_file
  FROM feeds f JOIN landing_objects o ON starts_with(o.object_key, ltrim(f.prefix, '/'))
  WHERE lower(o.object_key) LIKE '%.json'
), loads AS (
  SELECT target_table, _source_file, min(_ingested_at) AS loaded_at FROM bronze_rows GROUP BY ALL
), lags AS (
  SELECT target_table, (epoch_us(loaded_at) - epoch_us(last_modified)) / 1e6 AS waited
  FROM files JOIN loads USING (target_table, _source_file) WHERE loaded_at >= last_modified
)
SELECT target_table, count(waited) AS n_files,
       list(waited ORDER BY waited)[(count(waited) * 50 + 99) // 100] AS p50_seconds,
       list(waited ORDER BY waited)[(count(waited) * 95 + 99) // 100] AS p95_seconds,
       max(waited) AS max_seconds
FROM feeds LEFT JOIN lags USING (target_table)
GROUP BY target_table
