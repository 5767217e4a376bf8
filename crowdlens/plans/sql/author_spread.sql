WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
pairs AS (
    SELECT period, author, community, count(*) AS n FROM cleaned GROUP BY ALL
)
, a AS (SELECT period, author, count(*) AS c FROM pairs GROUP BY ALL)
SELECT period, count(*) AS authors, count(*) FILTER (WHERE c = 1) AS single_community_authors,
       avg(c) AS mean_communities, max(c) AS max_communities
FROM a GROUP BY period
