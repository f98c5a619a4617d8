WITH sound AS (
    SELECT *, trim(updated_at, ' ') AS written FROM bronze_rows WHERE _corrupt_record IS NULL
), clocks AS (
    SELECT
        *,
        CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)')
                THEN try_strptime(written[:19], '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(written, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d')
                THEN try_strptime(written, '%d/%m/%Y %H:%M')
        END AS wall_clock,
        CASE length(written)
            WHEN 16 THEN 7 * 60
            WHEN 20 THEN 0
            ELSE if(written[20] = '-', -1, 1) * (60 * try_cast(written[21:22] AS int) + try_cast(written[24:25] AS int))
        END AS minutes_ahead
    FROM sound
), timed AS (
    SELECT
        *,
        CASE
            WHEN year(wall_clock) BETWEEN 1900 AND 2999 AND abs(minutes_ahead) <= 18 * 60
                THEN timezone('UTC', wall_clock - to_minutes(minutes_ahead))
        END AS changed_at
    FROM clocks
)
SELECT
    target_table,
    _batch_id,
    _source_file,
    record_id,
    revision,
    changed_at,
    translate(nullif(trim(unit_code, ' '), ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS unit_code,
    translate(nullif(trim(status, ' '), ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS status,
    amount,
    place.district AS district,
    place.ward AS ward,
    CASE WHEN record_id IS NULL THEN 'NO_ID' WHEN changed_at IS NULL THEN 'NO_TIME' END AS reject_reason
FROM timed
