WITH t AS (
    SELECT *, regexp_replace(source_file, '^RC_', '') AS period, CASE WHEN regexp_full_match(regexp_replace(created_utc, '^\s+|\s+$', '', 'g'),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
          THEN CAST(floor(TRY_CAST(regexp_replace(created_utc, '^\s+|\s+$', '', 'g') AS DOUBLE)) AS BIGINT) END AS ts,
           epoch(CAST(regexp_replace(source_file, '^RC_', '') || '-01' AS DATE)) AS lo,
           epoch(CAST(regexp_replace(source_file, '^RC_', '') || '-01' AS DATE) + INTERVAL 1 MONTH) AS hi,
           row_number() OVER (PARTITION BY id, source_file, author, subreddit, subreddit_id, link_id, parent_id,
               body, created_utc, score, gilded, controversiality, edited, distinguished, author_flair_text,
               retrieved_on) AS copy_no
    FROM comment_log
)
SELECT period, CASE
    WHEN author IS NULL THEN 'missing_author'
    WHEN author = '[deleted]' THEN 'deleted_author'
    WHEN subreddit IS NULL THEN 'missing_community'
    WHEN ts IS NULL THEN 'bad_timestamp'
    WHEN ts < lo OR ts >= hi THEN 'out_of_month'
    WHEN copy_no > 1 THEN 'repeat'
    ELSE 'ok' END AS reason, count(*) AS n
FROM t GROUP BY ALL
