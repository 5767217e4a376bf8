WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, sizes AS (SELECT period, community, sum(n) AS n FROM pairs GROUP BY ALL)
SELECT period, count(*) FILTER (WHERE n > {community_min}) AS active,
       CAST(floor(sqrt(count(*) FILTER (WHERE n > {community_min}))) AS INTEGER) AS k
FROM sizes GROUP BY period
