WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, a AS (
    SELECT period, author, CAST(row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, author) - 1 AS INTEGER) AS author_idx
    FROM pairs GROUP BY period, author
), c AS (
    SELECT period, community, CAST(row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, community) - 1 AS INTEGER) AS community_idx
    FROM pairs GROUP BY period, community
)
SELECT p.period, p.author, p.community, p.n, a.author_idx, c.community_idx
FROM pairs p JOIN a USING (period, author) JOIN c USING (period, community)
