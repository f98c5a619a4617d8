-- Each request with its defaults filled in and a verdict on its arguments.
WITH filled AS (
  SELECT request_id, coalesce(target_table, 'lake.bronze.raw_json') AS target_table,
         coalesce(multiline, false) AS multiline,
         coalesce(manifest_key, '') <> '' AS by_manifest, coalesce(prefix, '') <> '' AS by_prefix
  FROM load_requests
), judged AS (
  SELECT *, CASE
    WHEN NOT regexp_full_match(target_table, '[A-Za-z_]\w*\.[A-Za-z_]\w*\.[A-Za-z_]\w*') THEN 'BAD_TABLE_NAME'
    WHEN by_manifest AND by_prefix THEN 'BOTH_SOURCES'
    WHEN NOT by_manifest AND NOT by_prefix THEN 'NO_SOURCE'
    ELSE 'OK' END AS code
  FROM filled
)
SELECT request_id, target_table, multiline,
       CASE WHEN code = 'OK' THEN if(by_manifest, 'manifest', 'prefix') END AS load_mode, code
FROM judged
