WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, present AS (SELECT DISTINCT regexp_replace(source_file, '^RC_', '') AS period FROM comment_log),
cur AS (
    SELECT period, community, author, strftime(CAST(period || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next FROM pairs
),
nxt AS (SELECT DISTINCT period, author FROM pairs)
SELECT c.period, c.community, count(*) AS authors, count(*) - count(x.author) AS churned,
       (count(*) - count(x.author)) / count(*) AS churn
FROM cur c SEMI JOIN present pr ON pr.period = c.next
LEFT JOIN nxt x ON x.period = c.next AND x.author = c.author
GROUP BY c.period, c.community
