-- The JSON files under each feed's prefix, numbered in key order.
WITH files AS (
  SELECT f.target_table, f.manifest_prefix, o.object_key, o.size_bytes, o.last_modified,
         's3a://rawzone/' || o.object_key AS _source_file
  FROM feeds f JOIN landing_objects o ON starts_with(o.object_key, ltrim(f.prefix, '/'))
  WHERE lower(o.object_key) LIKE '%.json'
)
SELECT target_table, object_key, _source_file AS uri, size_bytes,
       row_number() OVER (PARTITION BY target_table ORDER BY object_key) AS file_no
FROM files
