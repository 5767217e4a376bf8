WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
counts AS (SELECT period, community, count(*) AS n FROM cleaned GROUP BY ALL),
present AS (SELECT DISTINCT regexp_replace(source_file, '^RC_', '') AS period FROM comment_log),
j AS (
    SELECT c.period, c.community, c.n,
           CASE WHEN pr.period IS NOT NULL THEN coalesce(p.n, 0) END AS prev_n
    FROM counts c
    LEFT JOIN counts p ON p.community = c.community
        AND p.period = strftime(CAST(c.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
    LEFT JOIN present pr ON pr.period = strftime(CAST(c.period || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
)
SELECT period, community, n, prev_n, n - prev_n AS change FROM j
