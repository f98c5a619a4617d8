-- Files and bytes per feed and hour of landing.
WITH files AS (
  SELECT f.target_table, f.manifest_prefix, o.object_key, o.size_bytes, o.last_modified,
         's3a://rawzone/' || o.object_key AS _source_file
  FROM feeds f JOIN landing_objects o ON starts_with(o.object_key, ltrim(f.prefix, '/'))
  WHERE lower(o.object_key) LIKE '%.json'
)
SELECT target_table, timezone('UTC', date_trunc('hour', timezone('UTC', last_modified))) AS window_start,
       count(*) AS n_files, count(*) FILTER (size_bytes = 0) AS n_empty, sum(size_bytes)::BIGINT AS total_bytes,
       max(size_bytes) AS largest_bytes
FROM files
GROUP BY target_table, window_start
