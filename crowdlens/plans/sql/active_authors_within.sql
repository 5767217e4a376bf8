WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
active AS (SELECT period, community FROM cleaned GROUP BY ALL HAVING count(*) > {community_min})
SELECT c.period, c.author, count(*) AS n FROM cleaned c JOIN active a USING (period, community)
GROUP BY ALL HAVING count(*) > {author_min}
