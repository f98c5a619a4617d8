-- The prefix feeds' files that their tables have no row from.
WITH files AS (
  SELECT f.target_table, f.manifest_prefix, o.object_key, o.size_bytes, o.last_modified,
         's3a://rawzone/' || o.object_key AS _source_file
  FROM feeds f JOIN landing_objects o ON starts_with(o.object_key, ltrim(f.prefix, '/'))
  WHERE lower(o.object_key) LIKE '%.json'
)
SELECT target_table, object_key, _source_file AS uri, size_bytes
FROM files ANTI JOIN bronze_rows USING (target_table, _source_file)
WHERE manifest_prefix IS NULL
