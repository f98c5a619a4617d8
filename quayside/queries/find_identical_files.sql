-- Non-empty JSON files whose bytes exist under several keys.
SELECT object_key, sha256(body) AS sha256, count(*) OVER (PARTITION BY body) AS n_copies,
       first_value(object_key) OVER (PARTITION BY body ORDER BY last_modified, object_key) AS original_key
FROM landing_objects
WHERE lower(object_key) LIKE '%.json' AND octet_length(body) > 0
QUALIFY n_copies > 1
