WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
)
SELECT period, author, count(*) AS n FROM cleaned GROUP BY ALL HAVING count(*) > 5
