SELECT id, retrieved_on, created_utc, CAST(to_timestamp(CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END) AT TIME ZONE 'UTC' AS DATE) AS day FROM comment_log
