-- Totals per event type, taken on the events themselves: landing and loading must not change them.
SELECT event_type, count(*) AS n_rows, count(DISTINCT coalesce(ts::DATE::VARCHAR, 'undated')) AS n_folders,
       count(DISTINCT user_id) AS n_users, sum(value) FILTER (isfinite(value)) AS total_value
FROM events
GROUP BY event_type
