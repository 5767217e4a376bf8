WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
t AS (SELECT period, id, author, community, CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS created_utc FROM cleaned)
SELECT * FROM t WHERE created_utc >= epoch(TIMESTAMP '2011-01-15') AND created_utc < epoch(TIMESTAMP '2011-01-16')
