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
within AS (
    SELECT p.period, p.author, sum(p.n) AS n FROM pairs p
    JOIN sizes s ON s.period = p.period AND s.community = p.community AND s.n > {community_min}
    GROUP BY ALL
)
SELECT s.period, count(*) AS communities, count(*) FILTER (WHERE s.n > {community_min}) AS active_communities,
       coalesce(any_value(a.active_authors), 0) AS active_authors,
       coalesce(any_value(a.feature_authors), 0) AS feature_authors
FROM sizes s LEFT JOIN (
    SELECT period, count(*) AS active_authors, count(*) FILTER (WHERE n > {author_min}) AS feature_authors
    FROM within GROUP BY ALL
) a ON a.period = s.period
GROUP BY s.period
