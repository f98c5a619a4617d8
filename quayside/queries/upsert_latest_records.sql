-- The winning version of each record.
SELECT target_table, record_id, revision, status, title, amount, _ingested_at, _source_file
FROM bronze_rows
WHERE record_id IS NOT NULL AND _corrupt_record IS NULL
QUALIFY row_number() OVER (
  PARTITION BY target_table, record_id
  ORDER BY revision DESC NULLS LAST, _ingested_at DESC, _source_file DESC,
           status DESC NULLS LAST, title DESC NULLS LAST, amount DESC NULLS LAST) = 1
