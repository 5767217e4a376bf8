WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
)
SELECT id, retrieved_on, CAST(generate_subscripts(string_split(body, ' '), 1) - 1 AS INTEGER) AS pos,
       unnest(string_split(body, ' ')) AS word
FROM cleaned WHERE body IS NOT NULL
