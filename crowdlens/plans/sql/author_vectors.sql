WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, sizes AS (
    SELECT period, community, CAST(row_number() OVER (PARTITION BY period ORDER BY sum(n) DESC, community) - 1 AS INTEGER) AS cidx
    FROM pairs GROUP BY period, community
), sz AS (SELECT period, CAST(count(*) AS INTEGER) AS size FROM sizes GROUP BY period)
SELECT p.period, p.author, any_value(s.size) AS size, list(c.cidx ORDER BY c.cidx) AS indices,
       list(CAST(p.n AS DOUBLE) ORDER BY c.cidx) AS "values"
FROM pairs p JOIN sizes c USING (period, community) JOIN sz s USING (period)
GROUP BY p.period, p.author
