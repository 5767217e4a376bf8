WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
a AS (SELECT period, author, count(*) AS n FROM cleaned GROUP BY ALL),
r AS (SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY n DESC, author) AS INTEGER) AS rank, author, n FROM a)
SELECT * FROM r WHERE rank <= 20
