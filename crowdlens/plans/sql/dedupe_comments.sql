SELECT regexp_replace(source_file, '^RC_', '') AS period, * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS rn FROM comment_log
) WHERE rn = 1
