SELECT regexp_replace(source_file, '^RC_', '') AS period, count(*) AS before,
       count(*) FILTER (WHERE author IS NOT NULL AND author <> '[deleted]') AS after,
       count(DISTINCT author) FILTER (WHERE author <> '[deleted]') AS authors
FROM comment_log GROUP BY ALL
