WITH t AS (
    SELECT id, source_file, CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS created_utc,
           epoch(CAST(regexp_replace(source_file, '^RC_', '') || '-01' AS DATE)) AS lo,
           epoch(CAST(regexp_replace(source_file, '^RC_', '') || '-01' AS DATE) + INTERVAL 1 MONTH) AS hi
    FROM comment_log
)
SELECT id, source_file, created_utc, CAST(to_timestamp(created_utc) AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN created_utc < lo THEN 'before' ELSE 'after' END AS side
FROM t WHERE created_utc < lo OR created_utc >= hi
