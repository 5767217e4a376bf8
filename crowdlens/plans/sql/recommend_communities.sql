WITH members AS (
    SELECT DISTINCT author, subreddit AS community FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
sizes AS (SELECT community, count(*) AS n FROM members GROUP BY ALL),
shared AS (
    SELECT a.community AS c, b.community AS d, count(*) AS n
    FROM members a JOIN members b ON a.author = b.author AND a.community <> b.community GROUP BY ALL
),
likeness AS (
    SELECT c, d, s.n / sqrt(x.n * y.n) AS similarity
    FROM shared s JOIN sizes x ON x.community = c JOIN sizes y ON y.community = d
),
scores AS (
    SELECT m.author, s.c AS community, sum(similarity) AS score
    FROM members m JOIN likeness s ON s.d = m.community
    WHERE NOT EXISTS (SELECT 1 FROM members o WHERE o.author = m.author AND o.community = s.c)
    GROUP BY ALL
),
gaps AS (
    SELECT *, coalesce(lag(score) OVER (PARTITION BY author ORDER BY score DESC) - score >= 1e-9, false) AS is_lower FROM scores
),
steps AS (
    SELECT *, sum(is_lower::INT) OVER (PARTITION BY author ORDER BY score DESC) AS step FROM gaps
),
ranked AS (
    SELECT author, CAST(row_number() OVER (PARTITION BY author ORDER BY step, community) AS INTEGER) AS rank, community, score
    FROM steps
)
SELECT * FROM ranked WHERE rank <= 10
