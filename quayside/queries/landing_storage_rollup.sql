-- Objects and bytes under every beginning of a key that ends in a slash.
WITH beginnings AS (
  SELECT object_key, size_bytes, last_modified, left(object_key, unnest(range(1, length(object_key) + 1))) AS folder
  FROM landing_objects
)
SELECT folder, (length(folder) - length(replace(folder, '/', '')))::INTEGER AS depth, count(*) AS n_objects,
       count(*) FILTER (lower(object_key) LIKE '%.json') AS n_json, count(*) FILTER (size_bytes = 0) AS n_empty,
       sum(size_bytes)::BIGINT AS total_bytes, max(last_modified) AS newest
FROM beginnings
WHERE folder LIKE '%/'
GROUP BY folder
