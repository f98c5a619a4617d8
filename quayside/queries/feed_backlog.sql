-- Arrivals, loads and the files still waiting, per feed and day.
WITH files AS (
  SELECT f.target_table, f.manifest_prefix, o.object_key, o.size_bytes, o.last_modified,
         's3a://rawzone/' || o.object_key AS _source_file
  FROM feeds f JOIN landing_objects o ON starts_with(o.object_key, ltrim(f.prefix, '/'))
  WHERE lower(o.object_key) LIKE '%.json'
), loads AS (
  SELECT target_table, _source_file, min(_ingested_at) AS loaded_at FROM bronze_rows GROUP BY ALL
), stays AS (
  SELECT target_table, size_bytes, timezone('UTC', last_modified)::DATE AS arrived_on,
         if(loaded_at IS NULL, NULL, timezone('UTC', greatest(loaded_at, last_modified))::DATE) AS left_on
  FROM files LEFT JOIN loads USING (target_table, _source_file)
), report_days AS (
  SELECT target_table, arrived_on AS report_day FROM stays
  UNION SELECT target_table, left_on FROM stays WHERE left_on IS NOT NULL
), states AS (
  SELECT *, arrived_on <= report_day AND coalesce(left_on > report_day, true) AS waits
  FROM report_days JOIN stays USING (target_table)
)
SELECT target_table, report_day, count(*) FILTER (arrived_on = report_day) AS arrived_files,
       count(*) FILTER (left_on = report_day) AS loaded_files, count(*) FILTER (waits) AS waiting_files,
       sum(if(waits, size_bytes, 0))::BIGINT AS waiting_bytes
FROM states
GROUP BY target_table, report_day
