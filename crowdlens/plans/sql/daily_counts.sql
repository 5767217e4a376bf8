WITH cleaned AS (
    SELECT regexp_replace(source_file, '^RC_', '') AS period, id, retrieved_on,
           author, subreddit AS community, body, created_utc
    FROM comment_log
    WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
),
days AS (SELECT period, CAST(d AS DATE) AS day FROM (SELECT DISTINCT regexp_replace(source_file, '^RC_', '') AS period FROM comment_log) p, generate_series(CAST(period || '-01' AS DATE), last_day(CAST(period || '-01' AS DATE)), INTERVAL 1 DAY) g(d)),
cnt AS (SELECT period, CAST(to_timestamp(CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM cleaned GROUP BY ALL)
SELECT d.period, d.day, coalesce(c.n, 0) AS n FROM days d LEFT JOIN cnt c USING (period, day)
