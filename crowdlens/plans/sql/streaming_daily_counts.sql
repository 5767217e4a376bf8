WITH c AS (
    SELECT subreddit AS community, CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS t FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
)
SELECT CAST(to_timestamp(t) AT TIME ZONE 'UTC' AS DATE) AS day, community, count(*) AS n FROM c WHERE t IS NOT NULL GROUP BY ALL
