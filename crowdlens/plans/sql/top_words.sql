WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
w AS (SELECT word, count(*) AS n FROM (SELECT unnest(string_split(body, ' ')) AS word FROM cleaned WHERE body IS NOT NULL) GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM w ORDER BY n DESC, word LIMIT 20
