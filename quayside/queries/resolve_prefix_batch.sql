-- The batch id of every configured or requested prefix.
WITH prefixes AS (
  SELECT prefix FROM feeds UNION SELECT prefix FROM load_requests
), files AS (
  SELECT object_key FROM landing_objects WHERE lower(object_key) LIKE '%.json'
)
SELECT prefix, count(object_key) AS n_files,
       'prefix:' || prefix || ':' || left(sha256(string_agg(object_key, chr(10) ORDER BY object_key)), 16) AS batch_id,
       if(count(object_key) = 0, 'NOT_FOUND', 'OK') AS code
FROM prefixes LEFT JOIN files ON starts_with(object_key, ltrim(prefix, '/'))
WHERE prefix <> ''
GROUP BY prefix
