-- The distinct versions of all records.
SELECT DISTINCT target_table, record_id, revision, updated_at, status, title
FROM bronze_rows
WHERE record_id IS NOT NULL AND _corrupt_record IS NULL
