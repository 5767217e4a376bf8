WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, sizes AS (SELECT period, community, sum(n) AS n FROM pairs GROUP BY ALL),
active AS (SELECT period, community, n FROM sizes WHERE n > {community_min}),
kept AS (
    SELECT p.period, p.author, CAST(sum(p.n) AS BIGINT) AS n FROM pairs p JOIN active a USING (period, community)
    GROUP BY ALL HAVING sum(p.n) > {author_min}
),
vocab AS (
    SELECT period, author, CAST(row_number() OVER (PARTITION BY period ORDER BY n DESC, author) - 1 AS INTEGER) AS idx, n
    FROM kept
)
SELECT period, author, idx, n FROM vocab
