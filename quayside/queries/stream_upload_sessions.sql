-- Each uploader's objects, cut wherever more than 15 minutes pass.
WITH gaps AS (
  SELECT uploader, object_key, size_bytes, last_modified,
         last_modified - lag(last_modified) OVER (PARTITION BY uploader ORDER BY last_modified) AS gap
  FROM landing_objects WHERE uploader IS NOT NULL
), numbered AS (
  SELECT *, sum(if(gap > INTERVAL 15 MINUTES, 1, 0)) OVER (PARTITION BY uploader ORDER BY last_modified) AS session_no
  FROM gaps
)
SELECT uploader, min(last_modified) AS started_at, max(last_modified) AS ended_at, count(*) AS n_objects,
       count(*) FILTER (lower(object_key) LIKE '%.json') AS n_json, sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY uploader, session_no
