WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), sets AS (
    SELECT is_item, id, list_distinct(list_transform(
        range(len(words) - 4), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingles
    FROM (SELECT *, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[\pL\pN]+') AS words FROM texts)
), postings AS (
    SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), matches AS (
    SELECT d.id AS doc_id, count(*) / i.size AS containment
    FROM postings d JOIN postings i ON d.shingle = i.shingle AND i.is_item AND NOT d.is_item
    GROUP BY d.id, i.id, i.size
    HAVING count(*) / i.size >= 0.8
), totals AS (
    SELECT doc_id, count(*) AS n_items, max(containment) AS containment FROM matches GROUP BY doc_id
)
SELECT doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0)::INT AS n_items,
    coalesce(containment, 0) AS containment
FROM documents LEFT JOIN totals USING (doc_id)
