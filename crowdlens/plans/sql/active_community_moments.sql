WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
SELECT period, community, CAST(sum(n) AS BIGINT) AS total, CAST(sum(n*n) AS BIGINT) AS sum_sq FROM pairs GROUP BY ALL HAVING sum(n) > {community_min}
