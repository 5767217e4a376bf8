SELECT period, CAST(d AS DATE) AS day FROM (
    SELECT DISTINCT regexp_replace(source_file, '^RC_', '') AS period FROM comment_log
) p, generate_series(CAST(period || '-01' AS DATE), last_day(CAST(period || '-01' AS DATE)), INTERVAL 1 DAY) g(d)
