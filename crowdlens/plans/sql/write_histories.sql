WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, safe AS (
    SELECT * FROM pairs
    WHERE NOT (contains(author, ' [ ') OR contains(author, ' ]') OR contains(author, ', ') OR contains(author, '=')
            OR contains(community, ' [ ') OR contains(community, ' ]') OR contains(community, ', ') OR contains(community, '='))
)
SELECT period, author, author || ' [ ' || string_agg(community || '=' || CAST(n AS VARCHAR), ', ' ORDER BY community) || ' ]' AS value
FROM safe GROUP BY period, author
